"""Array helpers for code that runs inside tasks, mostly about consecutive runs of elements."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text, or elements of lists, that a task works on at once. Its arrays stay in the cache.
SLICE_SIZE = 1 << 18


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, its place within its run."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The :func:`offsets` of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in ascending order."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def build_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list per run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of a column of lists, one list after the other."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def value_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements in each list, or the bytes in each text. A null has none."""
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(column: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Consecutive ranges of rows that exceed the size limit by less than their last row."""
    bounds = run_offsets(
        lengths_to_offsets(value_lengths(column))[:-1] // limit
    ).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str, limit: int = SLICE_SIZE
) -> Callable[..., Column]:
    """An Arrow function of columns that sees a bounded slice of the first one at a time."""

    def by_slices(*columns: pa.Array) -> pa.Array:
        parts = list(iter_slices(columns[0], limit)) or [slice(0, 0)]
        results = [function(*[each[part] for each in columns]) for part in parts]
        # Workers are reused, and Arrow would keep for each of them the most that it ever needed.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    by_slices.__name__ = function.__name__
    return F.arrow_udf(by_slices, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], least_bytes: int
) -> Iterator[pa.Table]:
    """Consecutive batches, put together until they are large enough for array operations."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.get_total_buffer_size()
        if size >= least_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack_records_by_key(
    name: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """One row per distinct key, with the key's records as parallel lists in their given order.

    Shuffling such rows takes far fewer bytes, and far less sorting, than a row per record.
    """
    order = np.argsort(keys, kind="stable")
    bounds = run_offsets(keys[order])
    lists = {
        column: build_list_array(values[order], bounds)
        for column, values in columns.items()
    }
    return pa.record_batch({name: keys[order[bounds[:-1]]], **lists})
