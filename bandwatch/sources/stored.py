"""Parquet tables with idempotent writes, so retrying after a crash never duplicates or loses rows.

Plain Parquet has no ``MERGE``. Both table classes stage each write in a new folder and commit it
as the final step, so a job that fails midway leaves the table unchanged. Concurrent writers to the
same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from bandwatch.functions.times import period_number
from bandwatch.sources.folders import Folder

FOLDED_AT_ONCE = 12

_TOMBSTONE_COLUMN = "_removed"
_MIN_RANK = -(2**63)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class _Layer(NamedTuple):
    folder: str
    generation: int = 0
    top_rank: int | None = None


class WriteId(NamedTuple):
    """Idempotency key for a write. Each sender must number its writes in increasing order."""

    sender: str
    number: int = 0


class Partitioning(NamedTuple):
    """A partition column and its expression, which yields a non-null date, integer or plain word."""

    name: str
    value: Column

    @classmethod
    def by_column(cls, name: str) -> "Partitioning":
        return cls(name, col(name))

    @classmethod
    def by_period(cls, time: str, seconds: int) -> "Partitioning":
        return cls(f"{time}_by_{seconds}s", period_number(time, seconds))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*(col(field.name).cast(field.dataType) for field in schema))


class BatchTable:
    """An append-only Parquet table with one ``batch_id=<n>`` folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        return self._folder.has(f"batch_id={batch_id}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless an earlier attempt already committed it."""
        if not self.has(batch_id):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            _cast_to_schema(rows, self._schema).write.parquet(
                f"{self._folder.path}/{staging_dir}"
            )
            self._folder.reveal(staging_dir, f"batch_id={batch_id}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        name = "" if batch_id is None else f"batch_id={batch_id}"
        if not self._folder.has(name):
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(f"{self._folder.path}/{name}").select(self._schema.names)


class MergeTable:
    """A partitioned, merge-on-read Parquet table where each write appends only the changed rows.

    The latest file in ``commits`` lists each partition's layers (folders under ``data``) and the
    write IDs applied so far. Rows are deduplicated by ``key``, keeping the most recent write.
    Once a partition has ``FOLDED_AT_ONCE`` layers of the same generation, they are compacted into
    one layer of the next generation, which keeps write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        key: Sequence[str] = (),
        rank: Column | None = None,
    ) -> None:
        """``key`` must determine the partition. Without a key, partitions can only be overwritten.

        Pass an integer ``rank`` if, in every merge, a row fully replaces any lower-ranked row (null
        ranks lowest). Each write then records its maximum rank, so merges can prune partitions.
        """
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._rank = None if rank is None else coalesce(rank, lit(_MIN_RANK))
        self._partitioning = partitioning or Partitioning("part", lit(0))
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._head = _get_latest_commit(self._commits) or {
            "version": 0,
            "folders": {},
            "applied": {},
        }
        if (
            self._head.get("partitioning", self._partitioning.name)
            != self._partitioning.name
        ):
            raise ValueError(f"{path} is partitioned by {self._head['partitioning']}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MergeTable":
        """Open an existing table for reading at its latest commit."""
        commit = _get_latest_commit(Folder(spark, f"{path}/commits"))
        if commit is None:
            raise FileNotFoundError(f"nothing has been committed to {path}")
        schema = StructType.fromJson(commit["schema"])
        key = commit.get("key", ())
        return cls(
            spark, path, schema, Partitioning.by_column(commit["partitioning"]), key
        )

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._head["folders"])

    def partitions_of(self, rows: DataFrame) -> dict[str, int | None]:
        """Map each partition value in ``rows``, as a string, to the minimum rank of its rows."""
        min_rank = lit(None) if self._rank is None else F.min(self._rank)
        ranks = rows.groupBy(self._partitioning.value.alias("value")).agg(
            min_rank.alias("rank")
        )
        return dict(ranks.select(col("value").cast("string"), "rank").collect())

    def read(
        self, partitions: Iterable[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table or only the given partitions.

        ``matching`` holds a subset of the key columns and filters rows before any shuffle.
        """
        layer_groups = self._stacks(partitions)
        rows = self._scan(
            [group[0] for group in layer_groups if len(group) == 1], matching
        )
        if to_merge := [
            layer for group in layer_groups if len(group) > 1 for layer in group
        ]:
            rows = rows.union(self._newest(self._scan(to_merge, matching)))
        return rows.filter(isnull(_TOMBSTONE_COLUMN)).select(self._schema.names)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``rows``, scanning only their partitions.

        A partition is pruned if ``rows`` outrank all of its rows, since a merge would not use them.
        """
        min_ranks = self.partitions_of(rows) if self.partitions() else {}
        to_scan = [
            value for value, rank in min_ranks.items() if self._may_reach(value, rank)
        ]
        return self.read(to_scan, rows.select(self._key))

    def versions(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read without deduplicating, which avoids a shuffle but may return superseded rows."""
        layers = [layer for group in self._stacks(partitions) for layer in group]
        return (
            self._scan(layers)
            .filter(isnull(_TOMBSTONE_COLUMN))
            .select(self._schema.names)
        )

    def has_applied(self, write_id: WriteId | None) -> bool:
        if write_id is None:
            return False
        return write_id.number <= self._head["applied"].get(write_id.sender, -1)

    def upsert(
        self,
        rows: DataFrame,
        write_id: WriteId | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key) and delete the ``removed`` keys, without a lookup."""
        if not self._key:
            raise ValueError("only a table with a key takes changes to single rows")
        if self.has_applied(write_id):
            return
        changes = self._as_stored(rows)
        if removed is not None:
            tombstones = removed.select(*self._key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(*self._partitioning).hint(
            "rebalance", self._partitioning.name
        )
        updated_layers = {
            value: self._folded([*self._head["folders"].get(value, []), layer])
            for value, layer in self._write(changes).items()
        }
        self._commit(updated_layers, (), write_id)

    def merge(
        self, rows: DataFrame, merge_fn: MergeFunction, write_id: WriteId | None = None
    ) -> None:
        """Upsert ``merge_fn(existing, rows)``, where ``existing`` is ``lookup(rows)``.

        If ``merge_fn`` is not idempotent, pass a ``write_id`` so the write is applied only once.
        ``rows`` are evaluated up to three times, so cache them if they are expensive to compute.
        """
        if not self.has_applied(write_id):
            self.upsert(merge_fn(self.lookup(rows), rows), write_id)

    def replace(
        self,
        rows: DataFrame,
        emptied: Iterable[str] = (),
        write_id: WriteId | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``emptied``."""
        if not self.has_applied(write_id):
            written = self._write(self._as_stored(rows).withColumn(*self._partitioning))
            self._commit(
                {value: [layer] for value, layer in written.items()}, emptied, write_id
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier writes, for a retention job to clean up."""
        in_use = {layer.folder for group in self._stacks(None) for layer in group}
        writes = [name for name in self._data.names() if name < self._next_write()]
        folders = (
            f"{write}/{name}" for write in writes for name in self._data.names(write)
        )
        return [
            f"{self._data.path}/{folder}" for folder in folders if folder not in in_use
        ]

    def _stacks(self, partitions: Iterable[str] | None) -> list[list[_Layer]]:
        layers = self._head["folders"]
        return [
            layers[v]
            for v in (layers if partitions is None else partitions)
            if v in layers
        ]

    def _may_reach(self, partition: str, rank: int | None) -> bool:
        """Return whether the partition may contain a row ranked ``rank`` or higher."""
        max_ranks = (
            layer.top_rank for layer in self._head["folders"].get(partition, [])
        )
        return any(
            rank is None or max_rank is None or max_rank >= rank
            for max_rank in max_ranks
        )

    def _scan(
        self, layers: list[_Layer], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            StructType([*self._schema])
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add("write", "string")
        )
        if not layers:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        rows = reader.parquet(
            *(f"{self._data.path}/{layer.folder}" for layer in layers)
        )
        if matching is not None:
            join_keys = matching.distinct().toDF(
                *(f"wanted_{name}" for name in matching.columns)
            )
            conditions = [
                col(name).eqNullSafe(col(f"wanted_{name}")) for name in matching.columns
            ]
            rows = rows.join(join_keys, conditions, "semi")
        return rows.select(schema.names)

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(self._key).orderBy(desc("write"))
        )
        return (
            versions.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return _cast_to_schema(rows, self._schema).withColumn(
            _TOMBSTONE_COLUMN, lit(None).cast("boolean")
        )

    def _folded(self, layers: list[_Layer]) -> list[_Layer]:
        older = layers[:-FOLDED_AT_ONCE]
        recent = layers[-FOLDED_AT_ONCE:]
        if (
            len(recent) < FOLDED_AT_ONCE
            or recent[0].generation != recent[-1].generation
        ):
            return layers
        rows = self._newest(self._scan(recent)).drop("write")
        rows = rows if older else rows.filter(isnull(_TOMBSTONE_COLUMN))
        compacted = self._write(
            rows.withColumn(*self._partitioning), recent[0].generation + 1
        )
        return self._folded([*older, *compacted.values()])

    def _next_write(self) -> str:
        return f"write={self._head['version'] + 1:012d}"

    def _write(self, rows: DataFrame, generation: int = 0) -> dict[str, _Layer]:
        """Write ``rows`` without committing them and return the new layer for each partition."""
        write_dir = f"{self._next_write()}-{uuid.uuid4().hex}"
        observation = Observation()
        if self._rank is not None:
            rows = rows.observe(observation, F.max(self._rank).alias("top_rank"))
        rows.write.partitionBy(self._partitioning.name).parquet(
            f"{self._data.path}/{write_dir}"
        )
        partition_dirs = self._data.names(write_dir)
        max_rank = (
            observation.get["top_rank"]
            if partition_dirs and self._rank is not None
            else None
        )
        return {
            name.partition("=")[2]: _Layer(f"{write_dir}/{name}", generation, max_rank)
            for name in partition_dirs
        }

    def _commit(
        self,
        updated_layers: dict[str, list[_Layer]],
        emptied: Iterable[str],
        write_id: WriteId | None,
    ) -> None:
        dropped = set(emptied)
        retained = {
            v: layers for v, layers in self._head["folders"].items() if v not in dropped
        }
        commit = {
            "version": self._head["version"] + 1,
            "schema": self._schema.jsonValue(),
            "partitioning": self._partitioning.name,
            "key": self._key,
            "folders": retained | updated_layers,
            "applied": self._head["applied"] | dict([write_id] if write_id else []),
        }
        staging_file = f"_draft-{uuid.uuid4().hex}"
        self._commits.write_text(staging_file, json.dumps(commit))
        self._commits.reveal(staging_file, f"{commit['version']:012d}.json")
        self._head = commit


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's current output from either a merge table or an append-only table."""
    if Folder(spark, path).has("commits"):
        return MergeTable.open(spark, path).read()
    return spark.read.parquet(path)


def _get_latest_commit(commits: Folder) -> dict | None:
    names = commits.names()
    if not names:
        return None
    commit = json.loads(commits.read_text(names[-1]))
    for value, entry in commit["folders"].items():
        # Tables written by release 0.1 store a single folder name per partition.
        layers = [[entry]] if isinstance(entry, str) else entry
        commit["folders"][value] = [_Layer(*layer) for layer in layers]
    return commit
