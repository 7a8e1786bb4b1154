"""Split text into words on ASCII whitespace, producing Spark columns or word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all

from bandwatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
)
from bandwatch.llm.batches import flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the ASCII-lowercased words and per-text offsets into those hashes."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return _hash_slices(data, starts, lengths), np.searchsorted(starts, text_offsets)


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice by summing its mixed 8-byte chunks, each salted with the remaining length."""
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, n_chunks) << 3
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunks += remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(chunks), lengths_to_offsets(n_chunks)[:-1])


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each sequence of ``n`` consecutive word hashes."""
    ngram_hashes = word_hashes[: max(len(word_hashes) - n + 1, 0)].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)
