"""Helpers for resizing a task's Arrow batches and converting between Arrow and NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bandwatch.llm.arrays import lengths_to_offsets, runs

Batches = Iterable[pa.RecordBatch]

MAX_BATCH_BYTES = 2**21


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling about ``target_size`` each. No item is split or dropped."""
    for start, length in zip(
        *runs(lengths_to_offsets(sizes)[:-1] // target_size), strict=True
    ):
        yield slice(start, start + length)


def rebatch_by_size(
    batches: Batches, column: str, target_size: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches so that each has about ``target_size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in slice_by_size(
            length_fn(values).fill_null(0).to_numpy(), target_size
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Batches, keys: Sequence[str], least_rows: int = 1
) -> Batches:
    """Rebatch rows, splitting at the first key boundary after at least ``least_rows`` rows.

    The input must be sorted by ``keys``, which must not be null.
    """
    buffered, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        boundaries = runs(*key_columns)[0]
        if [column[0] for column in key_columns] == last_key:
            boundaries = boundaries[1:]
        start = 0
        for boundary in boundaries.tolist():
            if n_buffered + boundary - start >= least_rows:
                yield pa.concat_batches([*buffered, batch[start:boundary]])
                buffered, n_buffered, start = [], 0, boundary
        buffered.append(batch[start:])
        n_buffered += len(batch) - start
        last_key = [column[-1] for column in key_columns]
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element ``offsets``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
