"""Matching rows against a table of band rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from bandwatch.functions.bands import in_any_band, in_band
from bandwatch.operators.joins import as_literal, join_low_cardinality
from bandwatch.sources.folders import snapshot
from bandwatch.spec import MEASURES, Measure

MeasureValues = Mapping[Measure, Column]

_NUM_RANGE_BINS = 64


def raw_measure_values() -> MeasureValues:
    """Map each measure to its raw column, for matching readings instead of window averages."""
    return {measure: col(measure.name) for measure in MEASURES}


class RuleSet:
    """A snapshot of the rules at construction time, unaffected by later changes to the source.

    A small table is inlined as a literal in the query plan and matched without a join or a
    shuffle. A larger one uses a binned range join, so each row is compared only with the bands
    overlapping its bins. Methods match on each measure's average unless ``values`` is given.
    """

    def __init__(
        self, rules: DataFrame, measures: Sequence[Measure] = MEASURES
    ) -> None:
        self._literal = as_literal(rules)
        self._table = rules if self._literal is not None else snapshot(rules)
        self._averages = {measure: col(measure.avg) for measure in measures}

    def candidates(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with all rules, whether or not they match."""
        if self._literal is None:
            return join_low_cardinality(df, self._table, on=[])
        return df.select("*", inline(self._literal))

    def matches(self, df: DataFrame, values: MeasureValues | None = None) -> DataFrame:
        """Join each row to its matching rules, once per rule even if several bands match."""
        values = values or self._averages
        if self._literal is None:
            return _binned_range_join(df, self._table, values)
        return self.candidates(df).filter(in_any_band(values))

    def alerts(self, df: DataFrame, values: MeasureValues | None = None) -> DataFrame:
        """Return one row per distinct input row and matching ``code``.

        This needs no extra shuffle when ``df`` comes directly from an aggregation.
        """
        matched = self.matches(df, values).filter(col("code").isNotNull())
        return matched.select(*df.columns, "code").distinct()

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a sorted array of matching ``codes`` to each row. Input rows must be distinct."""
        if self._literal is None:
            matched = self.matches(df).select(*df.columns, "code")
            grouped = matched.unionByName(df, allowMissingColumns=True).groupBy(
                df.columns
            )
            return grouped.agg(sort_array(collect_set("code")).alias("codes"))

        def is_match(rule: Column) -> Column:
            return in_any_band(self._averages, rule.getField) & rule["code"].isNotNull()

        codes = F.filter(self._literal, is_match)["code"]
        return df.withColumn("codes", sort_array(array_distinct(codes)))


def _binned_range_join(
    df: DataFrame, rules: DataFrame, values: MeasureValues
) -> DataFrame:
    """Match values to bands with an equi-join on bins split at quantiles of the band bounds."""
    measures = list(values)
    bounds = [
        struct(
            col(measure.lower_bound).cast("double").alias("band_from"),
            col(measure.upper_bound).cast("double").alias("band_to"),
        )
        for measure in measures
    ]
    bands = (
        rules.select("*", posexplode(array(*bounds)).alias("measure_number", "band"))
        .select(*rules.columns, "measure_number", "band.*")
        .filter(col("band_from") < col("band_to"))
    )
    probs = [i / _NUM_RANGE_BINS for i in range(1, _NUM_RANGE_BINS)]
    endpoints = bands.select(explode(array("band_from", "band_to")).alias("bound"))
    edges = lit(sorted(set(endpoints.approxQuantile("bound", probs, 0.001)))).cast(
        "array<double>"
    )

    def get_bin(value: Column) -> Column:
        return size(F.filter(edges, lambda edge: edge <= value))

    band_bins = sequence(get_bin(col("band_from")), get_bin(col("band_to")))
    value_bins = array(
        *(when(value.isNotNull(), get_bin(value)) for value in values.values())
    )
    joined = join_low_cardinality(
        df.select("*", posexplode(value_bins).alias("measure_number", "value_range")),
        bands.withColumn("value_range", explode(band_bins)),
        on=["measure_number", "value_range"],
    )
    # A rule can join on several measures; keep only the first matching one to avoid duplicates.
    first_match = coalesce(
        *(when(in_band(values[m], m), i) for i, m in enumerate(measures))
    )
    return joined.filter(col("measure_number") == first_match).select(
        *df.columns, *rules.columns
    )
