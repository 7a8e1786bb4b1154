"""Byte-pair encoding (BPE) using an index of pair positions, and the corresponding decoding.

For each batch, a task concatenates the distinct pieces (pre-tokens) into one linked list of
symbols. An index maps the rank of each mergeable pair to all its positions. Merges are applied in
ascending rank order, each at all its positions at once, and only the pairs adjacent to a merge are
reindexed. Neither encoding nor decoding requires a shuffle.
"""

import heapq
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, IntegerType, StringType

from bandwatch.llm.arrays import lengths_to_offsets, concat_ranges, runs
from bandwatch.llm.batches import (
    Batches,
    binary_array,
    rebatch_by_size,
    flatten_bytes,
    list_array,
)
from bandwatch.llm.frames import carried, unpack_carried_columns
from bandwatch.llm.pretokens import find_piece_offsets
from bandwatch.llm.vocabulary import NO_RANK, Vocabulary
from bandwatch.llm.words import text_or_empty

_ENCODE_BATCH_BYTES = 2**22
_DECODE_BATCH_IDS = 2**18
_NO_SYMBOL = -1


def encode_texts(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each ``text`` in full as the ``tokenizers`` library does, adding no special tokens.

    Returns one row per input row, with the passthrough columns in ``carry`` and the token ``ids``.

    Null or empty text produces no ids. A special token that appears literally in the text maps to
    its own id. Invalid UTF-8 is treated as U+FFFD. Duplicate rows get the same ids, other columns
    are ignored, and empty input returns an empty result.
    """
    texts_df = documents_df.select(
        carried(carry), text_or_empty("text").cast("binary").alias("text")
    )
    schema = texts_df.drop("text").schema.add("ids", ArrayType(IntegerType()))
    return unpack_carried_columns(
        texts_df.mapInArrow(partial(_encode_batches, vocabulary=vocabulary), schema)
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, including special tokens.

    Returns one row per input row, with the passthrough columns in ``carry`` and the ``text``. Null
    and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD.
    """
    ids_df = encoded_df.select(carried(carry), col("ids"))
    schema = ids_df.drop("ids").schema.add("text", StringType())
    return unpack_carried_columns(
        ids_df.mapInArrow(partial(_decode_batches, vocabulary=vocabulary), schema)
    )


class _PairIndex:
    """A doubly linked list of symbols, with the positions of mergeable pairs indexed by rank.

    The list begins and ends with the ``_NO_SYMBOL`` sentinel, which also separates pieces and
    replaces symbols removed by a merge.
    """

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary) -> None:
        self._symbols = symbols
        self._vocabulary = vocabulary
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = self._next - 2
        self._rank_at = np.full(len(symbols), NO_RANK, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.arange(len(symbols) - 1))

    def merge_all(self) -> np.ndarray:
        while self._active:
            rank = heapq.heappop(self._active)
            candidates = np.concatenate(self._positions.pop(rank))
            if len(valid_positions := candidates[self._rank_at[candidates] == rank]):
                self._merge(valid_positions, *self._vocabulary.merges[rank].tolist())
        return self._symbols

    def _merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        if left_id == right_id:
            positions = self._every_other(np.unique(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged_id, _NO_SYMBOL
        self._rank_at[right_positions] = NO_RANK
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, from left to right, in each run of a repeated symbol."""
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        _, run_lengths = runs(np.cumsum(is_run_start))
        return positions[concat_ranges(0, run_lengths) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at ``positions``. ``merge_all`` skips stale entries."""
        pair = self._symbols[positions], self._symbols[self._next[positions]]
        self._rank_at[positions] = ranks = self._vocabulary.ranks_of(*pair)
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts, counts = runs(ranks)
        for rank, start, n in np.column_stack([ranks[starts], starts, counts]).tolist():
            if rank in self._positions:
                self._positions[rank].append(positions[start : start + n])
            elif rank != NO_RANK:
                self._positions[rank] = [positions[start : start + n]]
                heapq.heappush(self._active, rank)


def _encode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in rebatch_by_size(batches, "text", _ENCODE_BATCH_BYTES):
        data, offsets = flatten_bytes(_sanitize_utf8(batch["text"]))
        splits = find_piece_offsets(data, offsets, vocabulary.added_tokens)
        pieces = binary_array(data, splits).dictionary_encode()
        encoded = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
        ids = list_array(
            encoded.values, encoded.offsets.to_numpy()[splits.searchsorted(offsets)]
        )
        yield pa.record_batch({"carried": batch["carried"], "ids": ids})


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = flatten_bytes(pieces)
    symbols = np.insert(vocabulary.byte_ids[data], offsets, _NO_SYMBOL)
    separators = offsets + np.arange(len(offsets))
    for token, token_id in vocabulary.added_tokens.items():
        if (piece_idx := pieces.index(token).as_py()) >= 0:
            symbols[separators[piece_idx] : separators[piece_idx + 1]] = _NO_SYMBOL
            symbols[separators[piece_idx] + 1] = token_id
    symbols = _PairIndex(symbols, vocabulary).merge_all()
    (token_positions,) = (symbols != _NO_SYMBOL).nonzero()
    return list_array(
        symbols[token_positions], token_positions.searchsorted(separators)
    )


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    # Append an empty token as a placeholder for unknown ids.
    unknown_id = len(vocabulary.token_bounds) - 1
    offsets = np.append(vocabulary.token_bounds, vocabulary.token_bounds[-1])
    tokens = binary_array(vocabulary.token_bytes, offsets)
    for batch in rebatch_by_size(batches, "ids", _DECODE_BATCH_IDS):
        ids = batch["ids"].flatten().fill_null(unknown_id).to_numpy()
        data, starts = flatten_bytes(
            tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        texts = _sanitize_utf8(binary_array(data, starts[lengths_to_offsets(counts)]))
        yield pa.record_batch({"carried": batch["carried"], "text": texts})


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [data.decode(errors="replace") for data in texts.to_pylist()], pa.string()
        )
