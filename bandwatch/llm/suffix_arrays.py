"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

Suffix sorting uses SA-IS (Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting", 2009). PLCP construction follows Kärkkäinen, Manzini and Puglisi ("Permuted
longest-common-prefix array", 2009).
"""

import numpy as np

from bandwatch.llm.arrays import lengths_to_offsets, sliding_uint64, concat_ranges, runs

_PENDING = -1
_SHORT_BLOCK = 48
_LONG_BLOCK = 2**15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. ``data`` must be under 2**31 bytes."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. ``symbols`` must end with a unique 0 sentinel."""
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    if np.diff(bucket_offsets).max() == 1:
        return np.argsort(symbols).astype(np.int32)

    # A suffix is S-type (smaller than the next suffix) if a larger symbol follows its leading run.
    run_starts, run_lengths = runs(symbols)
    is_s_type = np.repeat(
        np.append(np.diff(symbols[run_starts]) > 0, True), run_lengths
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    sa = _induced_sort(
        symbols,
        is_s_type,
        bucket_offsets,
        lms_starts[_radix_argsort(symbols[lms_starts])],
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[sa[is_lms[sa]]]
    lms_ranks = _rank_lms_substrings(symbols, lms_starts, lms_order)
    return _induced_sort(
        symbols, is_s_type, bucket_offsets, lms_starts[_sort_suffixes(lms_ranks)]
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, given their sorted ``order``."""
    starts = lms_starts[order]
    lengths = np.append(np.diff(lms_starts) + 1, 1)[order]
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    ties = np.flatnonzero(~is_new_rank)[1:]
    positions = concat_ranges(starts[ties], lengths[ties])
    prev_positions = positions + np.repeat(
        starts[ties - 1] - starts[ties], lengths[ties]
    )
    is_new_rank[
        np.repeat(ties, lengths[ties])[symbols[positions] != symbols[prev_positions]]
    ] = True
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Place the LMS ``seeds`` at their bucket tails, then induce L-type and S-type suffixes."""
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_offsets) - 1)
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, np.diff(bucket_offsets) - l_type_counts]
    ).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(l_type_counts)), sub_bucket_sizes)

    # Slots that stay empty in the first pass hold suffix 0, which has no predecessor to induce.
    sa = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    run_starts, counts = runs(symbols[seeds])
    sa[
        concat_ranges(bucket_offsets[symbols[seeds[run_starts]] + 1] - counts, counts)
    ] = seeds

    targets = np.full(
        len(symbols), -1, np.int16 if len(bucket_offsets) < 2**15 else np.int32
    )
    targets[1:] = np.where(is_s_type, -1, symbols)[:-1]
    _induce_pass(sa, targets, bucket_offsets[:-1].copy())

    reversed_sa = np.where(is_l_slot, sa, np.int32(_PENDING))[::-1].copy()
    targets[1:] = np.where(is_s_type, symbols, -1)[:-1]
    reversed_sa[-1] = len(symbols) - 1
    _induce_pass(reversed_sa, targets, len(symbols) - bucket_offsets[1:])
    return reversed_sa[::-1]


def _induce_pass(sa: np.ndarray, targets: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``sa`` and append each suffix's predecessor to the bucket given by ``targets``.

    All slots before the first pending one are final, so they are processed as one vectorized block.
    """
    offset, block_size = 0, _LONG_BLOCK
    while offset < len(sa):
        block = sa[offset : offset + block_size]
        if block[first_pending := block.argmin()] == _PENDING:
            block = block[:first_pending]
        block_size = min(4 * len(block) + 4 * _SHORT_BLOCK, _LONG_BLOCK)
        if len(block) < _SHORT_BLOCK:
            _induce_pass_sequential(sa.data, targets.data, heads.data, offset)
            offset += _SHORT_BLOCK
            continue
        offset += len(block)
        buckets = targets[block]
        (indices,) = (buckets >= 0).nonzero()
        indices = indices[_radix_argsort(buckets[indices])]
        buckets = buckets[indices]
        run_starts, counts = runs(buckets)
        sa[concat_ranges(heads[buckets[run_starts]], counts)] = block[indices] - 1
        heads[buckets[run_starts]] += counts


def _induce_pass_sequential(
    sa: memoryview, targets: memoryview, heads: memoryview, offset: int
) -> None:
    """Induce sequentially when each slot depends on the previous one, as in a run of one symbol."""
    for suffix in sa[offset : offset + _SHORT_BLOCK]:
        if (bucket := targets[suffix]) >= 0:
            sa[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys, using 16-bit radix sort passes."""
    order = keys.astype(np.uint16).argsort(kind="stable")
    if keys.max(initial=0) < 2**16:
        return order
    return order[(keys[order] >> 16).astype(np.uint16).argsort(kind="stable")]


def build_plcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``sa``, in text order.

    Bytes are compared only at irreducible positions, where the two suffixes are preceded by
    different bytes. Every other value is one less than the value at the previous position.
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[sa[1:]] = sa[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(prev_suffix) == 1) & (
        data[:-1] == data[prev_suffix[1:] - 1]
    )

    chunks = sliding_uint64(data)
    match_ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(~is_reducible)
    match_length = 0
    while len(starts):
        positions = starts + match_length
        prev_positions = prev_suffix[starts] + match_length
        diff_bits = chunks[positions] ^ chunks[prev_positions]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(positions, prev_positions))
        match_ends[starts] = positions + step
        starts = starts[step == 8]
        match_length = match_length + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
