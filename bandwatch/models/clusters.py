"""K-means clustering of sensors by mean temperature and humidity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct, when

from bandwatch.catalog import query
from bandwatch.functions.moments import has_multiple_values
from bandwatch.operators.kmeans import kmeans_labels
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table

N_CLIMATE_CLUSTERS = 6


def cluster_by_climate(readings: DataFrame, k: int = N_CLIMATE_CLUSTERS) -> DataFrame:
    """Cluster sensors by their mean temperature and humidity, each standardized to unit variance.

    Cluster ids start at 0 and are ordered by each cluster's minimum sensor id.
    """
    feature_cols = ("t_mean", "h_mean")
    sensor_means = snapshot(
        readings.groupBy("sensor_id")
        .agg(avg("temperature").alias("t_mean"), avg("humidity").alias("h_mean"))
        .dropna()
    )
    stat_exprs = (
        array(avg(n), when(has_multiple_values(n), stddev_pop(n))) for n in feature_cols
    )
    global_stats = sensor_means.select(*stat_exprs).first()
    scaled_features = {
        f"{name}_scaled": (col(name) - (mean or 0.0)) / (stddev or 1.0)
        for name, (mean, stddev) in zip(feature_cols, global_stats, strict=True)
    }
    points = sensor_means.withColumns(scaled_features)
    labelled = points.withColumn(
        "label", kmeans_labels(points, list(scaled_features), k)
    )

    min_sensor_id = F.min("sensor_id").alias("lowest")
    cluster_stats = labelled.groupBy("label").agg(
        min_sensor_id, *map(avg, feature_cols)
    )
    centroid = lit(None).cast(
        "struct<cluster_id INT, t_centre DOUBLE, h_centre DOUBLE>"
    )
    for cluster_id, row in enumerate(
        sorted(cluster_stats.collect(), key=lambda row: row.lowest)
    ):
        fields = zip(
            ("cluster_id", "t_centre", "h_centre"), (cluster_id, *row[2:]), strict=True
        )
        centroid_struct = struct(*(lit(value).alias(name) for name, value in fields))
        centroid = when(col("label") == row.label, centroid_struct).otherwise(centroid)
    return labelled.withColumn("centre", centroid).select(
        "sensor_id", *feature_cols, "centre.*"
    )


@query
def sensor_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into six clusters of similar climate, each of which could share alert rules."""
    return cluster_by_climate(read_table(spark, data_dir, "sensor_readings"))
