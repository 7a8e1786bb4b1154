"""Content-defined anchors for finding candidate duplicate byte windows.

A window's anchor is the minimum hash of its substrings of a fixed, shorter length (a minimizer:
Roberts et al., 2004). Equal windows have equal anchors, and adjacent windows usually share one.
A text can therefore be split into segments of windows with the same anchor, and a segment whose
anchor occurs only once in the corpus contains no duplicate window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from bandwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    concat_ranges,
    runs,
)
from bandwatch.llm.batches import (
    Batches,
    binary_array,
    rebatch_by_size,
    flatten_bytes,
    rebatch_by_key,
)
from bandwatch.llm.frames import materialize
from bandwatch.operators.skew import shuffle_tasks

# A text is identified by its document's position in the corpus and its offset in that document.
ADDRESS_COLUMNS = ("rank", "variant", "offset")

_SEGMENT_FIELDS = {
    "anchor": "long",
    "variant": "long",
    "rank": "long",
    "offset": "int",
    "tally": "int",
    "start": "int",
    "n_windows": "int",
}
_SEGMENT_DTYPE = np.dtype(
    [
        (name, {"long": "<i8", "int": "<i4"}[sql_type])
        for name, sql_type in _SEGMENT_FIELDS.items()
    ]
)
_SEGMENT_BATCH_SIZE = 250_000
_WINDOW_BATCH_SIZE = 2**15


def find_candidate_segments(
    texts_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Find the text segments that may contain a duplicate window.

    ``texts_df`` has the ``ADDRESS_COLUMNS`` and ``bytes``. Returns a materialized DataFrame with
    the address, the ``start`` offset in the text, ``n_windows``, ``anchor`` and ``tally``. The
    maximum ``tally`` per anchor approximates that anchor's segment count. Segments are small and
    numerous, so they are packed by anchor bucket for the shuffle.
    """
    batch_bytes = _SEGMENT_BATCH_SIZE * (window - anchor_bytes + 2) // 2
    (n_bytes,) = texts_df.select(F.sum(octet_length("bytes"))).first()
    n_buckets = max((n_bytes or 0) // batch_bytes, 4 * shuffle_tasks(texts_df))

    def pack_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "bytes", batch_bytes):
            yield _pack_by_bucket(
                _split_into_segments(batch, window, anchor_bytes), n_buckets
            )

    packed_df = texts_df.mapInArrow(pack_segments, "bucket LONG, stretches BINARY")
    partitioned_df = packed_df.repartitionById(
        shuffle_tasks(texts_df), col("bucket").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("bucket")
    return materialize(
        sorted_df.mapInArrow(
            _filter_candidates, ", ".join(map(" ".join, _SEGMENT_FIELDS.items()))
        )
    )


def _split_into_segments(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> np.ndarray:
    """Split each text into segments of at most ``window`` windows that share an anchor."""
    data, offsets = flatten_bytes(batch["bytes"])
    if len(data) < window:
        return np.empty(0, _SEGMENT_DTYPE)
    starts, anchors = _find_minimizers(data, window, anchor_bytes)
    run_starts, occurrences = runs(anchors)
    starts = starts[run_starts]
    anchors = anchors[run_starts]

    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    splits = np.sort(np.concatenate([starts, offsets, ends]))
    text_idx = np.searchsorted(offsets[:-1], splits[:-1], side="right") - 1
    n_parts = np.where(splits[:-1] < ends[text_idx], -(-np.diff(splits) // window), 0)
    split_idx = np.repeat(np.arange(len(n_parts)), n_parts)
    positions = splits[split_idx] + concat_ranges(0, n_parts) * window
    text_idx = text_idx[split_idx]
    anchor_idx = np.searchsorted(starts, positions, side="right") - 1

    segments = np.empty(len(positions), _SEGMENT_DTYPE)
    for name in ADDRESS_COLUMNS:
        segments[name] = batch[name].to_numpy()[text_idx]
    segments["anchor"] = mix64(anchors[anchor_idx]).view(np.int64)
    segments["tally"] = np.minimum(occurrences[anchor_idx], 2)
    segments["start"] = positions - offsets[text_idx]
    segments["n_windows"] = np.minimum(splits[split_idx + 1] - positions, window)
    return segments


def _find_minimizers(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each minimizer, the start of the first window it anchors and its hash."""
    n_substrings = window - anchor_bytes + 1
    results = []
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            data[offset : offset + _WINDOW_BATCH_SIZE + window - 1], anchor_bytes
        )
        # Pack the position into the low 16 bits so the minimum key also gives the argmin.
        min_keys = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        span = 1
        while span < n_substrings:
            shift = min(span, n_substrings - span)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            span = span + shift
        starts, _ = runs(min_keys)
        min_positions = (min_keys[starts] & 0xFFFF).astype(np.int64)
        results.append((offset + starts, offset + min_positions, hashes[min_positions]))
    starts, positions, anchors = map(np.concatenate, zip(*results, strict=True))
    run_starts, _ = runs(positions)
    return starts[run_starts], anchors[run_starts]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    chunks = mix64(sliding_uint64(data).copy())
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes += chunks[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def _pack_by_bucket(segments: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack segments by bucket, pre-aggregating each anchor's ``tally`` onto one of its segments.

    The rest are already known candidates, so they are spread across buckets to avoid skew from
    frequent anchors.
    """
    order = np.argsort(segments["anchor"])
    run_starts, _ = runs(segments["anchor"][order])
    anchor_counts = np.add.reduceat(segments["tally"][order], run_starts)
    segments["tally"] = 0
    segments["tally"][order[run_starts]] = anchor_counts
    salt = segments["variant"] + segments["rank"] + segments["start"] // 4_096
    buckets = np.where(segments["tally"], segments["anchor"], salt) % n_buckets

    order = np.argsort(buckets, kind="stable")
    run_starts, _ = runs(buckets[order])
    packed = binary_array(segments.take(order), np.append(run_starts, len(order)))
    return pa.record_batch({"bucket": buckets[order[run_starts]], "stretches": packed})


def _filter_candidates(batches: Batches) -> Batches:
    for bucket in rebatch_by_key(batches, ["bucket"]):
        segments = flatten_bytes(bucket["stretches"])[0].view(_SEGMENT_DTYPE)
        order = np.argsort(segments["anchor"])
        run_starts, run_lengths = runs(segments["anchor"][order])
        partial_counts = segments["tally"][order].astype(np.int64)
        anchor_counts = np.repeat(
            np.add.reduceat(partial_counts, run_starts), run_lengths
        )
        is_candidate = (anchor_counts > 1) | (partial_counts == 0)
        candidates = segments.take(order[is_candidate])
        candidates["tally"] = np.minimum(anchor_counts[is_candidate], 2**31 - 1)
        yield pa.record_batch(
            {name: np.ascontiguousarray(candidates[name]) for name in _SEGMENT_FIELDS}
        )
