"""Starting, draining and supervising streaming jobs."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from bandwatch.operators.windows import late_readings
from bandwatch.sources.folders import Folder, new_working_folder
from bandwatch.spec import TRIGGER_SECONDS
from bandwatch.streaming.settings import stream_settings

log = logging.getLogger(__name__)

MAX_FAILURES = 10

_MAX_BACKOFF_SECONDS = 60
_POLL_SECONDS = 5


@dataclass(frozen=True)
class JobFolders:
    """Paths of a job's ``output`` and of its ``progress`` (checkpoint and state tables)."""

    output: str
    progress: str

    @classmethod
    def under(cls, base_dir: str) -> "JobFolders":
        return cls(f"{base_dir}/output", f"{base_dir}/progress")

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> "JobFolders":
        """Return new folders on shared storage for a job with no existing checkpoint."""
        return cls.under(new_working_folder(spark, job_name))


@dataclass(frozen=True)
class Sink:
    """A stream writer factory and, if the sink persists its rows, a function to read them back."""

    writer: Callable[[DataFrame], DataStreamWriter]
    read: Callable[[], DataFrame] | None = None


@dataclass(frozen=True)
class RunReport:
    """Metrics for one job run.

    ``late_readings`` counts readings that arrived after at least one of their windows had closed.
    ``late_groups`` is Spark's count of the same data in aggregation groups, e.g. (window, sensor).
    """

    batches: int = 0
    input_rows: int = 0
    late_readings: int = 0
    late_groups: int = 0

    def __add__(self, other: "RunReport") -> "RunReport":
        return RunReport(*map(sum, zip(astuple(self), astuple(other), strict=True)))


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A stream, its sink, and the folder where offsets, watermark and state are checkpointed.

    Set ``numbered_output`` if the sink skips batch IDs already written to that folder. A new
    checkpoint restarts batch IDs at zero, so the job then requires that folder to be empty.

    Set ``bypasses_state`` if the job reads its source a second time to recover rows dropped by its
    stateful operator. Its reports then count each input row once, and none as late.
    """

    rows: DataFrame
    sink: Sink
    progress: str
    numbered_output: str | None = None
    bypasses_state: bool = False

    def start(self, every_seconds: float | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger, or ``availableNow`` if no interval."""
        self._refuse_foreign_output()
        writer = self.sink.writer(self.rows)
        writer = writer.option("checkpointLocation", checkpoint_folder(self.progress))
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(every_seconds * 1000)} milliseconds"
            )
        with stream_settings(
            self.rows.sparkSession, self.progress, every_seconds is not None
        ):
            return writer.start()

    def _refuse_foreign_output(self) -> None:
        spark = self.rows.sparkSession
        output = self.numbered_output
        has_checkpoint = Folder(spark, checkpoint_folder(self.progress)).has("offsets")
        if output is not None and not has_checkpoint and Folder(spark, output).names():
            raise FileExistsError(
                f"{output} was not written with the progress in {self.progress}"
            )

    def await_report(self, query: StreamingQuery) -> RunReport:
        """Wait for the query to terminate, logging each batch, and return the total metrics."""
        report = RunReport()
        last_batch_id = -1
        finished = False
        while not finished:
            # Spark retains progress only for the most recent batches, so poll while the query runs.
            finished = query.awaitTermination(_POLL_SECONDS)
            for batch in query.recentProgress:
                if batch.batchId > last_batch_id and "addBatch" in batch.durationMs:
                    report = report + self._report_batch(batch)
                    last_batch_id = batch.batchId
        return report

    def _report_batch(self, batch: StreamingQueryProgress) -> RunReport:
        n_late_groups = sum(
            operator.numRowsDroppedByWatermark for operator in batch.stateOperators
        )
        n_rows, n_late_readings = batch.numInputRows, 0
        if self.bypasses_state:
            n_rows, n_late_groups = n_rows // 2, 0
        if n_late_groups:
            watermark_ms = get_late_event_watermark(
                self.rows.sparkSession, self.progress, batch.batchId
            )
            n_late_readings = late_readings(batch.observedMetrics, watermark_ms)
        message = "batch %d: %d rows; dropped as late: %d readings, in %d groups"
        level = logging.WARNING if n_late_groups else logging.INFO
        log.log(level, message, batch.batchId, n_rows, n_late_readings, n_late_groups)
        return RunReport(1, n_rows, n_late_readings, n_late_groups)

    def drain(self) -> RunReport:
        """Process all data that has arrived since the last run, then stop."""
        return drain_concurrently([self])[0]

    def result(self) -> DataFrame:
        """Return all rows in the sink, including those from earlier runs."""
        if self.sink.read is None:
            raise ValueError("this job's sink cannot be read back")
        return self.sink.read()

    def drained_result(self) -> DataFrame:
        self.drain()
        return self.result()

    def keep_running(
        self,
        every_seconds: float = TRIGGER_SECONDS,
        wait: Callable[[StreamingQuery], object] | None = None,
        max_failures: int = MAX_FAILURES,
        first_pause_seconds: float = 1.0,
    ) -> None:
        """Run until ``wait`` returns, restarting from the checkpoint after each failure.

        Restarts use exponential backoff, which resets when the query makes progress. The error is
        re-raised after ``max_failures`` consecutive failures.
        """
        failures = 0
        while True:
            query = self.start(every_seconds)
            try:
                (wait or self.await_report)(query)
                return
            except StreamingQueryException:
                failures = 1 if query.recentProgress else failures + 1
                if failures >= max_failures:
                    raise
                log.exception("%s failed; restarting", self.progress)
            finally:
                query.stop()
            time.sleep(
                min(first_pause_seconds * 2 ** (failures - 1), _MAX_BACKOFF_SECONDS)
            )


def checkpoint_folder(progress_dir: str) -> str:
    """Return the Spark checkpoint path in ``progress_dir``. State tables are stored next to it."""
    return f"{progress_dir}/checkpoint"


def get_late_event_watermark(
    spark: SparkSession, progress_dir: str, batch_id: int
) -> int:
    """Return a batch's late-event cutoff in epoch milliseconds: the previous batch's watermark."""
    if batch_id == 0:
        return 0
    offsets = Folder(spark, checkpoint_folder(progress_dir)).read_text(
        f"offsets/{batch_id - 1}"
    )
    return json.loads(offsets.splitlines()[1])["batchWatermarkMs"]


def drain_concurrently(jobs: Sequence[StreamJob]) -> list[RunReport]:
    """Drain several jobs concurrently. If one fails, the others are stopped."""
    queries, reports = [], []
    try:
        for job in jobs:
            queries.append(job.start())
        for job, query in zip(jobs, queries, strict=True):
            reports.append(job.await_report(query))
            log.info("%s: %s", job.progress, reports[-1])
    finally:
        for query in queries:
            query.stop()
    return reports
