"""Helpers for the integer arrays that tasks work on. A ragged array is its flat values and the offsets of its rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(begins: np.ndarray) -> np.ndarray:
    """The offsets of the runs that begin where ``begins`` is true."""
    return np.flatnonzero(np.append(begins, True))


def nonzero_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and ends of the runs of equal values other than 0 within the rows, and the offsets of each row's."""
    is_edge = np.append(changes(values), True)
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    wanted = np.flatnonzero(values[edges[:-1]] != 0)
    starts = edges[wanted]
    return starts, edges[wanted + 1], np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order of appearance, and the index of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def find_sorted_indices(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.LargeBinaryArray:
    """A ragged array as an Arrow column with the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and their offsets. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.LargeBinaryArray:
    """A ragged array of non-negative integers, by default of one row, as an Arrow column with seven bits a byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(values):
        goes_on = values > 127
        data[places] = values.astype(np.uint8) | goes_on.view(np.uint8) * np.uint8(128)
        longer = np.flatnonzero(goes_on)
        values = values[longer] >> 7
        places = places[longer] + 1
    return binary_array(starts[[0, -1] if offsets is None else offsets], data)


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that ``to_varints`` was given."""
    data, offsets = binary_values(column)
    bounds = np.flatnonzero(np.append(True, data < 128))
    octets = data[bounds[:-1]]
    values = (octets & 127).astype(np.int64)
    longer = np.flatnonzero(octets > 127)
    step = 1
    while len(longer):
        octets = data[bounds[longer] + step]
        values[longer] |= (octets & 127).astype(np.int64) << 7 * step
        longer = longer[np.flatnonzero(octets > 127)]
        step = step + 1
    return values, np.searchsorted(bounds, offsets)
