"""Band predicates. A band is the open interval between a rule's two bounds for one measure."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from bandwatch.spec import Measure

RuleField = Callable[[str], Column]


def in_band(value: Column, measure: Measure, rule_field: RuleField = col) -> Column:
    """Check whether ``value`` is strictly between the measure's bounds, with SQL null semantics.

    Bounds have no sentinel values. A rule ignores a measure by giving it an empty band, such as
    (-999, -999). ``rule_field`` looks up a field of the rule, by default in the row's columns.
    """
    return (rule_field(measure.lower_bound) < value) & (
        value < rule_field(measure.upper_bound)
    )


def in_any_band(
    values: Mapping[Measure, Column], rule_field: RuleField = col
) -> Column:
    """Check whether the rule fires, i.e. at least one measure's value is within its band."""
    return reduce(
        operator.or_, (in_band(value, m, rule_field) for m, value in values.items())
    )


def band_state(measure: Measure) -> Column:
    """Classify a band as ``live`` (active), ``off``, ``reversed`` or ``incomplete``."""
    lower = col(measure.lower_bound)
    upper = col(measure.upper_bound)
    return (
        when(lower < upper, "live")
        .when(lower == upper, "off")
        .when(lower > upper, "reversed")
        .otherwise("incomplete")
    )
