"""K-means with multiple initializations and no empty clusters.

Spark ML uses a single initialization and may return fewer clusters than requested. Here multiple
starts are initialized with k-means++ (Arthur and Vassilvitskii, 2007), then updated and scored
together in one pass per iteration. The best is refined with Lloyd's algorithm until it converges.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

NUM_STARTS = 32
TRIAL_ITERATIONS = 6
CONVERGENCE_TOLERANCE = 0.002

Point = Sequence[float]


def kmeans_labels(points: DataFrame, feature_cols: Sequence[str], k: int) -> Column:
    """Return a label expression for ``k`` clusters, or one cluster per distinct point if fewer.

    ``points`` is scanned once per iteration, so it should be materialized. ``feature_cols`` should
    be standardized. At convergence, the fraction of points closer to another cluster's mean is at
    most ``CONVERGENCE_TOLERANCE``.
    """
    centroids = (
        []
        if points.isEmpty()
        else _select_best_start(
            points, feature_cols, _init_centroids(points, feature_cols, k)
        )
    )
    if not centroids:
        return lit(0)
    labels = lit(-1)
    while True:
        nearest = _nearest_centroid(feature_cols, centroids)
        clusters = (
            points.select(
                *feature_cols, nearest.alias("nearest"), labels.alias("before")
            )
            .groupBy("nearest.cluster")
            .agg(
                array(*map(avg, feature_cols)).alias("mean"),
                count("*").alias("size"),
                count_if(col("before") != col("nearest.cluster")).alias("newcomers"),
                F.max(array("nearest.distance", *feature_cols)).alias("farthest"),
                (F.min(array(*feature_cols)) != F.max(array(*feature_cols))).alias(
                    "divisible"
                ),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.cluster)
        split_candidates = [
            cluster.farthest for cluster in clusters if cluster.divisible
        ]
        reassigned, total = (
            sum(cluster[n] for cluster in clusters) for n in ("newcomers", "size")
        )
        if reassigned <= CONVERGENCE_TOLERANCE * total:
            return labels

        labels = nearest["cluster"]
        centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < k and split_candidates:
            labels = lit(-1)
            centroids = [*centroids, max(split_candidates)[1:]]


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``cluster`` index."""
    candidates = []
    for index, centroid in enumerate(centroids):
        diffs = [
            col(name) - value
            for name, value in zip(feature_cols, centroid, strict=True)
        ]
        distance = sum(diff * diff for diff in diffs)
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("cluster"))
        )
    return array_min(array(*candidates))


def _summarise_per_start(
    points: DataFrame,
    feature_cols: Sequence[str],
    starts: list[np.ndarray],
    summary_fn: Callable,
) -> DataFrame:
    """Apply ``summary_fn`` to each batch for each ``start`` and return its rows as ``values``.

    It receives the start index, the points, their squared centroid distances and their hashes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, *columns = (column.to_numpy() for column in batch.columns)
            coordinates, rows = np.column_stack(columns), []
            for start, centroids in enumerate(starts):
                distances = ((coordinates[:, None] - centroids) ** 2).sum(axis=2)
                summaries = summary_fn(
                    start, coordinates, distances, hashes.view(np.uint64)
                )
                rows += (
                    {"start": start, "values": list(map(float, row))}
                    for row in summaries
                )
            yield pa.RecordBatch.from_pylist(rows)

    hashed = points.select(xxhash64(*points.columns).alias("hash"), *feature_cols)
    return hashed.mapInArrow(process_partition, "start BIGINT, values ARRAY<DOUBLE>")


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> list[np.ndarray]:
    """Sample centroids with k-means++, weighting by squared distance to the nearest centroid."""
    starts = [np.empty((0, len(feature_cols)))] * NUM_STARTS
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=(k, NUM_STARTS), dtype=np.uint64)
        | 1
    )

    def sample_candidate(
        start: int, coordinates: np.ndarray, distances: np.ndarray, hashes: np.ndarray
    ):
        uniform_samples = (
            (hashes * multipliers[distances.shape[1], start] >> 12) + 0.5
        ) / 2**52
        priority = (distances.min(axis=1) if distances.size else 1) / -np.log(
            uniform_samples
        )
        return [(priority.max(), *coordinates[priority.argmax()])]

    for _ in range(k):
        sampled = (
            _summarise_per_start(points, feature_cols, starts, sample_candidate)
            .groupBy("start")
            .agg(F.max("values"))
        )
        starts = [
            np.vstack([starts[start], centroid]) if priority > 0 else starts[start]
            for start, (priority, *centroid) in sorted(sampled.collect())
        ]
    return starts


def _select_best_start(
    points: DataFrame, feature_cols: Sequence[str], starts: list[np.ndarray]
) -> list[Point]:
    """Return the centroids of the lowest-cost start after ``TRIAL_ITERATIONS`` Lloyd iterations."""

    def sum_by_cluster(
        _: int, coordinates: np.ndarray, distances: np.ndarray, __: np.ndarray
    ):
        nearest = distances.argmin(axis=1)
        weights = (None, distances.min(axis=1), *coordinates.T)
        sums = np.column_stack([np.bincount(nearest, weight) for weight in weights])
        return [(cluster, *row) for cluster, row in enumerate(sums) if row[0]]

    cluster, *partial_sums = (col("values")[n] for n in range(3 + len(feature_cols)))
    for _ in range(TRIAL_ITERATIONS):
        grouped = _summarise_per_start(
            points, feature_cols, starts, sum_by_cluster
        ).groupBy("start", cluster)
        sums = np.array(sorted(grouped.agg(*map(F.sum, partial_sums)).collect()))
        start_ids, sizes, costs = sums[:, 0].astype(int), sums[:, 2], sums[:, 3]
        starts = [
            (sums[:, 4:] / sizes[:, None])[start_ids == start]
            for start in range(NUM_STARTS)
        ]
    return starts[np.bincount(start_ids, costs).astype(np.float32).argmin()].tolist()
