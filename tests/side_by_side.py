"""Run the cases of a slow test concurrently, since a small query uses only one core."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run(session, **parameters)`` for each selected test that uses the calling fixture.

    Each case runs in its own SparkSession. Yields a dict of futures keyed by pytest node ID.
    """
    # PySpark starts this server lazily on the first foreachBatch call, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    try:
        yield {
            c.nodeid: pool.submit(run, spark.newSession(), **c.callspec.params)
            for c in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
