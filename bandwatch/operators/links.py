"""Joins for comparing sensors with linked neighbors in the same air space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, sort_array, struct

from bandwatch.operators.joins import skew_join, join_lookup
from bandwatch.operators.skew import HotKeys
from bandwatch.sources.folders import snapshot


def orient_links_by_degree(links: DataFrame) -> DataFrame:
    """Orient each link from its lower-degree sensor to its higher-degree sensor.

    Nulls, self-links and duplicates are dropped. With m links, the out-degree is at most sqrt(2m),
    so a hub's rows are never replicated to each of its neighbors.
    """
    endpoints = (
        links.filter(col("sensor_id") != col("neighbor_id"))
        .select(sort_array(array("sensor_id", "neighbor_id")).alias("pair"))
        .distinct()
        .withColumn("end", explode("pair"))
    )
    degrees = endpoints.groupBy("end").agg(count("*").alias("degree"))
    sort_key = struct("degree", "end")
    return (
        join_lookup(endpoints, degrees, "end")
        .groupBy("pair")
        .agg(
            F.min(sort_key)["end"].alias("sensor_id"),
            F.max(sort_key)["end"].alias("neighbor_id"),
        )
        .drop("pair")
    )


class Neighbors:
    """A fleet's links from :func:`orient_links_by_degree`, materialized once, and their hot keys."""

    def __init__(self, links: DataFrame) -> None:
        self._oriented = snapshot(orient_links_by_degree(links))
        self._hubs = HotKeys(self._oriented, "neighbor_id")

    def meet(
        self, sensor_df: DataFrame, neighbor_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Join each sensor's rows to its neighbors' rows using the join keys ``on``, salting hubs.

        The neighbor's other columns are prefixed with ``neighbor_``. Each link is traversed in one
        direction only, so callers that need both directions must mirror the result.
        """
        renames = {
            name: f"neighbor_{name}" for name in neighbor_df.columns if name not in on
        }
        neighbors = neighbor_df.withColumnsRenamed(
            renames | {"sensor_id": "neighbor_id"}
        )
        linked = sensor_df.join(self._oriented, "sensor_id")
        return skew_join(self._hubs, linked, neighbors, ["neighbor_id", *on])
