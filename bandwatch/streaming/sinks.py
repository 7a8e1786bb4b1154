"""Output sinks for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.functions.times import DAY, HOUR
from bandwatch.sources.stored import WriteId, MergeTable, Partitioning, cached
from bandwatch.streaming.runner import JobFolders, Sink, StreamJob

# A merge scans the affected partitions. Small partitions suit a job that triggers often, while
# fewer, larger ones suit a job that processes days of backlog in a single batch.
LIVE_PARTITION_SECONDS = HOUR
BACKLOG_PARTITION_SECONDS = DAY

_TRUNCATE_WIDTH = 20

BatchHandler = Callable[[DataFrame, int], None]


def console_sink(
    mode: str = "append", truncate: bool = True, max_rows: int | None = None
) -> Sink:
    """Create a sink that prints each micro-batch, optionally limited to ``max_rows`` rows."""

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: {batch_df.count()} rows")
        print_rows(batch_df if max_rows is None else batch_df.limit(max_rows), truncate)

    return foreach_batch_sink(print_batch, mode=mode)


def print_rows(rows: DataFrame, truncate: bool) -> None:
    """Print one line per row, fetching one partition at a time. Bytes are shown in hexadecimal."""
    cells = []
    for name, dtype in rows.dtypes:
        cell = F.hex(name) if dtype == "binary" else col(name).cast("string")
        if truncate:
            truncated = concat(substring(cell, 1, _TRUNCATE_WIDTH - 3), lit("..."))
            cell = when(length(cell) > _TRUNCATE_WIDTH, truncated).otherwise(cell)
        cells.append(coalesce(cell, lit("NULL")))
    print(" | ".join(rows.columns))
    for (line,) in rows.select(concat_ws(" | ", *cells)).toLocalIterator():
        print(line.replace("\r", r"\r").replace("\n", r"\n"))


def foreach_batch_sink(
    handler: BatchHandler,
    read_output: Callable[[], DataFrame] | None = None,
    mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> Sink:
    """Create a sink that caches each micro-batch and passes it to ``handler`` if non-empty.

    ``condense``, if given, is applied first. Spark replays a batch after a crash, so ``handler``
    must be idempotent. The batch is counted before it is handled because a stateful query commits
    its state only if the whole batch is computed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(condense(batch_df) if condense else batch_df) as cached_df:
            if cached_df.count():
                handler(cached_df, batch_id)

    return Sink(
        lambda df: df.writeStream.outputMode(mode).foreachBatch(process_batch),
        read_output,
    )


def batch_write_id(batch_id: int) -> WriteId:
    return WriteId("stream", batch_id)


def append_job(rows: DataFrame, folders: JobFolders) -> StreamJob:
    """Build a job that appends each finalized row to a Parquet table exactly once."""
    sink = Sink(
        lambda df: df.writeStream.format("parquet").option("path", folders.output),
        lambda: rows.sparkSession.read.schema(rows.schema).parquet(folders.output),
    )
    return StreamJob(rows, sink, folders.progress, folders.output)


def upsert_job(
    rows: DataFrame,
    merge_keys: Sequence[str],
    partitioning: Partitioning,
    folders: JobFolders,
) -> StreamJob:
    """Build a job that upserts only the aggregate rows updated by each micro-batch."""
    table = MergeTable(
        rows.sparkSession, folders.output, rows.schema, partitioning, merge_keys
    )

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))

    return StreamJob(rows, Sink(build_writer, table.read), folders.progress)
