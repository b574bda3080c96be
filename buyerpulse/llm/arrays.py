"""NumPy and Arrow helpers for processing document batches on executors."""

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next value to get the 64-bit hash of the extended sequence."""
    mixed = values + np.multiply(hashes, _HASH_MULTIPLIER)
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    return mixed


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column's concatenated bytes and the n + 1 offsets that delimit its values."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_binary_column`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns of non-negative integers into one compressed blob for shuffling.

    Stored as rows, small integers would take five to ten times the space. Each byte plane of each column is
    compressed separately because high-order bytes are far more predictable than low-order bytes.
    """
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    params = zstandard.ZstdCompressionParameters.from_level(
        1, window_log=17, hash_log=6, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    parts = [bytes([len(columns), *widths])]
    for column, width in zip(columns, widths):
        for plane in (
            np.ascontiguousarray(column, "<u8").view(np.uint8).reshape(-1, 8).T[:width]
        ):
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packed: bytes) -> np.ndarray:
    """Deserialize the output of `pack_columns` into an int64 matrix with one row per packed column."""
    widths = packed[1 : 1 + packed[0]]
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(packed[1 + len(widths) :])
    )
    length = len(data) // sum(widths)
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), length))
    columns = np.zeros((len(widths), length, 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte in range(width):
            column[:, byte] = next(planes)
    return columns.view("<i8")[:, :, 0]


def pack_sorted(columns: np.ndarray) -> bytes:
    """Sort and delta-encode rows, then serialize them with `pack_columns`. Use when row order does not matter.
    A value is stored as a delta only if all preceding columns match the previous row.
    """
    columns = columns.take(np.lexsort(columns[::-1]), axis=1)
    same_prefix = np.ones(columns.shape[1], bool)
    encoded = []
    for column in columns:
        delta = np.diff(column, prepend=0)
        encoded.append(np.where(same_prefix, delta, column))
        same_prefix &= delta == 0
    return pack_columns(*encoded)


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_sorted`, returning the columns with their rows in ascending order."""
    columns = unpack_columns(packed)
    reset_mask = np.zeros(columns.shape[1], bool)
    for column in columns:
        prefix_sums = column.cumsum()
        is_nonzero = column != 0
        column[:] = prefix_sums - np.maximum.accumulate(
            (prefix_sums - column) * reset_mask
        )
        reset_mask |= is_nonzero
    return columns
