"""Reconciliation of the alerts topic against the alerts expected from the readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from bandwatch.operators.records import decode_alerts
from bandwatch.operators.windows import filter_attributable
from bandwatch.plans.alerting import AlertPlan
from bandwatch.spec import DEFAULT_SPEC, AlertSpec

_BODY_COLUMNS = ["window_start", "window_end", "t_avg", "h_avg", "code", "message"]


def reconcile_alerts(
    records: DataFrame,
    readings: DataFrame,
    rules: DataFrame,
    spec: AlertSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return alert payloads whose published count differs from the expected count.

    Published alerts have no sensor ID, so identical payloads are counted across sensors. The
    ``finding`` is ``unexpected`` if none were expected, ``missing`` if too few were published, and
    ``surplus`` otherwise. Malformed records are grouped into one unexpected all-null payload.
    Both sides are unioned and compared in a single aggregation.
    """
    expected = AlertPlan(filter_attributable(readings), rules, spec).alerts.withColumn(
        "is_due", lit(True)
    )
    published = decode_alerts(records).withColumn("is_due", lit(False))
    n_expected = col("n_due")
    n_published = col("n_published")
    finding = when(n_expected == 0, "unexpected").when(
        n_published < n_expected, "missing"
    )
    return (
        expected.select(*_BODY_COLUMNS, "is_due")
        .union(published.select(*_BODY_COLUMNS, "is_due"))
        .groupBy(_BODY_COLUMNS)
        .agg(
            count_if("is_due").alias("n_due"),
            count_if(~col("is_due")).alias("n_published"),
        )
        .filter(n_expected != n_published)
        .withColumn("finding", finding.otherwise("surplus"))
        .drop("window_end")
    )
