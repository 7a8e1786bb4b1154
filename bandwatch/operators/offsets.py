"""Least-squares estimation of node offsets from differences measured along a graph's edges."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, stack

from bandwatch.operators.joins import salt_count
from bandwatch.operators.skew import HotKeys, shuffle_tasks
from bandwatch.sources.folders import snapshot
from bandwatch.sources.stored import cached

ARCS_PER_TASK = 50_000

_STATE_COLUMNS = ("degree", "offset", "residual", "direction", "response")
_JOIN_KEY = ["neighbor", "salt"]


def fit_offsets(edges: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Return ``node``, ``degree`` and ``offset`` for edges ``(a, b, difference)``, each listed once.

    The offsets ``x`` minimize ``sum((x[a] - x[b] - difference)**2) + penalty * sum(x**2)``,
    that is, they solve ``(L + penalty * I) x = r`` for the graph Laplacian ``L``. The solver is the
    conjugate gradient variant of Chronopoulos and Gear (1989), which needs one job per iteration.
    Each offset's error is bounded by the maximum absolute residual divided by the penalty, so
    ``tolerance`` is a guaranteed error bound.
    """
    difference = col("difference")
    bidirectional_edges = stack(lit(2), "a", "b", difference, "b", "a", -difference)
    arcs = snapshot(
        edges.select(bidirectional_edges.alias("node", "neighbor", "difference"))
    )
    state = (
        arcs.groupBy("node")
        .agg(count("*").alias("degree"), F.sum(difference).alias("residual"))
        .withColumns(dict.fromkeys(("offset", "direction", "response"), lit(0.0)))
    )
    if not arcs.isEmpty():
        graph = PartitionedEdges(arcs)
        with cached(graph.arcs):
            state = _iterate_until_converged(state, graph, penalty, tolerance)
    return state.select("node", "degree", "offset")


class PartitionedEdges:
    """Directed edges, pre-partitioned with hot keys salted so iterations do not reshuffle them."""

    def __init__(self, arcs: DataFrame) -> None:
        self._salts = salt_count(HotKeys(arcs, "neighbor"), arcs)
        self._tasks = min(arcs.count() // ARCS_PER_TASK + 2, shuffle_tasks(arcs))
        salt = pmod(F.hash("node"), self._salts).alias("salt")
        self.arcs = arcs.select("node", "neighbor", salt).repartition(
            self._tasks, *_JOIN_KEY
        )

    def join(self, values: DataFrame) -> DataFrame:
        """Join ``values`` to the edges on ``neighbor``."""
        replicated = values.withColumn(
            "salt", explode(sequence(lit(0), self._salts - 1))
        )
        return self.arcs.join(
            replicated.repartition(self._tasks, *_JOIN_KEY).hint("shuffle_hash"),
            _JOIN_KEY,
        )


def _iterate_until_converged(
    state: DataFrame, graph: PartitionedEdges, penalty: float, tolerance: float
) -> DataFrame:
    residual = col("residual")
    preconditioned = residual / (col("degree") + penalty)
    preconditioned_matvec = residual - col("pull")
    metrics = [
        F.max(F.abs(residual)).alias("worst"),
        F.sum(preconditioned * residual).alias("gain"),
        F.sum(preconditioned * preconditioned_matvec).alias("curvature"),
    ]
    prev_residual_dot = step_size = None
    while True:
        messages = graph.join(
            state.select(col("node").alias("neighbor"), preconditioned.alias("pull"))
        )
        state = snapshot(
            state.unionByName(messages.select("node", "pull"), allowMissingColumns=True)
            .groupBy("node")
            .agg(*(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "pull")))
            .observe(observation := Observation(), *metrics)
        )
        max_residual, residual_dot, curvature = map(
            observation.get.get, ("worst", "gain", "curvature")
        )
        if max_residual < tolerance * penalty:
            return state

        beta = 0.0
        if prev_residual_dot is not None:
            beta = residual_dot / prev_residual_dot
            curvature -= beta * residual_dot / step_size
        prev_residual_dot = residual_dot
        step_size = residual_dot / curvature

        direction = preconditioned + col("direction") * beta
        direction_matvec = preconditioned_matvec + col("response") * beta
        state = state.select(
            "node",
            "degree",
            (col("offset") + direction * step_size).alias("offset"),
            (residual - direction_matvec * step_size).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("response"),
        )
