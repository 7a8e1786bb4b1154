"""Exact substring deduplication using suffix arrays.

A suffix array over the whole corpus is too large for one task, and arbitrary sharding would miss
duplicates across shards. The corpus is therefore sharded by content (see ``anchors``): every
occurrence of a window goes to the same shard, within a short segment of its document. Identical
segments are deduplicated first. Each shard's suffix array and longest common prefix (LCP) array
then identify the first occurrence of every window, and all other candidates are duplicates.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from bandwatch.llm.anchors import ADDRESS_COLUMNS, find_candidate_segments
from bandwatch.llm.arrays import lengths_to_offsets, concat_ranges, runs
from bandwatch.llm.batches import (
    Batches,
    binary_array,
    rebatch_by_size,
    flatten_bytes,
    list_array,
    slice_by_size,
    rebatch_by_key,
)
from bandwatch.llm.frames import skew_safe_join, materialize
from bandwatch.llm.suffix_arrays import build_plcp_array, build_suffix_array
from bandwatch.llm.words import text_or_empty

SHARD_PIECES = 8_192
CROWDED_PIECES = 1_024

_MAX_RANK = 2**63 - 1
_RESULT_SCHEMA = "doc_id LONG, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, kept BINARY"


def remove_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove all bytes covered by a repeated window from ``documents`` (``doc_id``, ``text``).

    A window is ``min_bytes`` consecutive UTF-8 bytes of one text. It is repeated if the same bytes
    also start earlier in that text, or in a document with a smaller id. Occurrences may overlap,
    and all are matched against the original input. The result is exact: hashes only determine
    where bytes are compared.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets, and the ``kept`` bytes. Span boundaries may split a multi-byte character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; other rows that share an id are ordered by text hash.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 8 <= min_bytes <= 2**15:
        raise ValueError("a window must have 8 to 32,768 bytes")
    text_bytes = text_or_empty("text").cast("binary")
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank"),
        xxhash64(text_bytes).alias("variant"),
        lit(0).alias("offset"),
        text_bytes.alias("bytes"),
    )
    marks = _mark_repeated_windows(texts.drop("doc_id"), min_bytes).groupBy(
        "rank", "variant"
    )
    marks = marks.agg(
        collect_set(struct("start", "n_windows", "level", "sign")).alias("marks")
    )
    marked = texts.join(marks, ["rank", "variant"], "left").select(
        "doc_id", "bytes", "marks"
    )
    return marked.mapInArrow(
        partial(_remove_repeated_spans, window=min_bytes), _RESULT_SCHEMA
    )


def _mark_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return signed window ranges whose ``sign`` values sum to 1 for repeated windows.

    A sign of 1 marks a candidate and -1 cancels it. Hot anchors, such as those in very common
    lines, would skew their shard, so their segments are not sorted together. They are reprocessed
    as separate texts in a second pass, with each window as its own anchor.
    """
    marks = []
    for level, anchor_bytes in enumerate(sorted({max(8, window // 24 * 8), window})):
        candidates = find_candidate_segments(texts, window, anchor_bytes)
        segments = materialize(_deduplicate_segments(texts, candidates, window))
        marks.append(
            _segments_to_marks(candidates, col("offset") + col("start"), level, 1)
        )

        hot_anchors = candidates.filter(col("tally") > CROWDED_PIECES).select("anchor")
        is_last_pass = anchor_bytes == window or hot_anchors.isEmpty()
        if not is_last_pass:
            hot_anchors = hot_anchors.distinct().withColumn("is_crowded", lit(True))
            segments = skew_safe_join(
                segments, hot_anchors, "anchor", "variant", "left"
            )
            texts = materialize(
                segments.filter("is_crowded").select(*ADDRESS_COLUMNS, "bytes")
            )
            segments = segments.filter(isnull("is_crowded")).drop("is_crowded")
            deferred = texts.withColumn("n_windows", octet_length("bytes") - window + 1)
            marks.append(_segments_to_marks(deferred, col("offset"), level, -1))
        marks.append(
            _segments_to_marks(
                _find_first_occurrences(segments, window), col("offset"), level, -1
            )
        )
        if is_last_pass:
            return reduce(DataFrame.union, marks)


def _segments_to_marks(
    stretches: DataFrame, start: Column, level: int, sign: int
) -> DataFrame:
    marks = stretches.select("rank", "variant", start.alias("start"), "n_windows")
    return marks.withColumns({"level": lit(level), "sign": lit(sign)})


def _deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract candidate segments, keeping the earliest address per ``anchor`` and ``bytes``."""
    segment = struct("anchor", "start", "n_windows")
    ranges_by_text = candidates.groupBy(*ADDRESS_COLUMNS).agg(
        collect_set(segment).alias("stretches")
    )
    schema = "anchor LONG, rank LONG, variant LONG, offset INT, bytes BINARY"
    extract_bytes = partial(_extract_segment_bytes, window=window)
    # Materialize so that the shuffled texts are freed before the segments are shuffled. In text
    # order the segments overlap, so they need little storage.
    segments = materialize(
        texts.join(ranges_by_text, list(ADDRESS_COLUMNS)).mapInArrow(
            extract_bytes, schema
        )
    )
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(struct(*ADDRESS_COLUMNS)).alias("address")
    )
    return earliest.select("anchor", "address.*", "bytes")


def _extract_segment_bytes(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_size(batches, "bytes"):
        data, bounds = flatten_bytes(batch["bytes"])
        text_indices = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths()
        )
        anchors, starts, n_windows = (
            f.to_numpy() for f in batch["stretches"].flatten().flatten()
        )
        lengths = n_windows + (window - 1)
        for chunk in slice_by_size(lengths, 2**20):
            rank, variant, offset = (
                batch[name].to_numpy()[text_indices[chunk]] for name in ADDRESS_COLUMNS
            )
            segment_bytes = data[
                concat_ranges(
                    bounds[text_indices[chunk]] + starts[chunk], lengths[chunk]
                )
            ]
            segments = binary_array(segment_bytes, lengths_to_offsets(lengths[chunk]))
            columns = [anchors[chunk], rank, variant, offset + starts[chunk], segments]
            yield pa.record_batch(columns, ["anchor", *ADDRESS_COLUMNS, "bytes"])


def _find_first_occurrences(segments: DataFrame, window: int) -> DataFrame:
    """Return the address and ``n_windows`` of each run of windows with no earlier occurrence."""
    segments_per_shard = SHARD_PIECES

    def scan_shards(batches: Batches) -> Batches:
        for shard in rebatch_by_key(batches, ["anchor"], segments_per_shard):
            yield _scan_shard(
                shard.sort_by([(name, "ascending") for name in ADDRESS_COLUMNS]), window
            )

    sharded = segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = "rank LONG, variant LONG, offset INT, n_windows INT"
    return materialize(sharded.mapInArrow(scan_shards, schema))


def _scan_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the first occurrence of each window. Segments must be sorted in corpus order."""
    data, bounds = flatten_bytes(shard["bytes"])
    suffix_array = build_suffix_array(data)
    is_group_start = build_plcp_array(data, suffix_array)[suffix_array] < window

    # Suffixes starting with the same window are adjacent, but some windows cross a segment boundary.
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)] = True
    candidates = np.where(is_window_start[suffix_array], suffix_array, len(data))
    is_first = np.zeros(len(data) + 1, bool)
    is_first[np.minimum.reduceat(candidates, np.flatnonzero(is_group_start))] = True

    starts, lengths = runs(is_first[:-1])
    starts, lengths = starts[is_first[starts]], lengths[is_first[starts]]
    segment_indices = np.searchsorted(bounds, starts, side="right") - 1
    rank, variant, offset = (
        shard[name].to_numpy()[segment_indices] for name in ADDRESS_COLUMNS
    )
    offset = (offset + starts - bounds[segment_indices]).astype(np.int32)
    columns = [rank, variant, offset, lengths.astype(np.int32)]
    return pa.record_batch(columns, [*ADDRESS_COLUMNS, "n_windows"])


def _remove_repeated_spans(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_size(batches, "bytes"):
        data, bounds = flatten_bytes(batch["bytes"])
        text_indices, starts, ends = _find_repeated_spans(
            batch["marks"], bounds, window
        )
        endpoints = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(endpoints) - 1) % 2 == 0, np.diff(endpoints)
        )
        span_bounds = np.searchsorted(text_indices, np.arange(len(bounds)))
        deduplicated = binary_array(
            data[keep_mask], bounds - lengths_to_offsets(ends - starts)[span_bounds]
        )
        offsets = [starts - bounds[text_indices], ends - bounds[text_indices]]
        spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
        columns = [
            batch["doc_id"],
            np.diff(bounds),
            list_array(spans, span_bounds),
            deduplicated,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _find_repeated_spans(
    marks: pa.Array, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge repeated windows into maximal spans and return their text indices, starts and ends."""
    starts, lengths, _, signs = (
        field.to_numpy() for field in marks.flatten().flatten()
    )
    starts = starts + np.repeat(bounds[:-1], marks.value_lengths().fill_null(0))
    endpoints = np.concatenate([starts, starts + lengths])
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    coverage = np.cumsum(np.concatenate([signs, -signs])[order])
    (repeated,) = ((coverage[:-1] > 0) & (np.diff(endpoints) > 0)).nonzero()
    starts = endpoints[repeated]
    ends = endpoints[repeated + 1] + window - 1

    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    run_starts, run_lengths = runs(text_indices, np.cumsum(starts > np.roll(ends, 1)))
    return (
        text_indices[run_starts],
        starts[run_starts],
        ends[run_starts + run_lengths - 1],
    )
