"""Arrow/NumPy conversions and helpers for vectorized computation on batches of rows."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS_ONLY = bytes(
    byte if chr(byte) in string.ascii_lowercase else ord(" ") for byte in range(256)
)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors), float)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def split_words(lower_texts: pa.Array) -> pa.ListArray:
    """Split lowercase texts into runs of a-z, with '' where a text starts or ends with any other character."""
    validity, offsets, content = lower_texts.buffers()
    cleaned = pa.py_buffer(bytes(content or b"").translate(_LETTERS_ONLY))
    buffers = [validity, offsets, cleaned]
    texts = pa.Array.from_buffers(
        lower_texts.type, len(lower_texts), buffers, offset=lower_texts.offset
    )
    return pc.ascii_split_whitespace(texts)


def find_known_items(
    lists: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each list item found in `vocabulary`, in input order."""
    vocab_indices = np.asarray(
        pc.index_in(pc.list_flatten(lists), vocabulary).fill_null(-1), np.intp
    )
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)
    )
    return row_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]


def scatter_add_rows(
    matrix: np.ndarray, source: np.ndarray, target: np.ndarray, n_targets: int
) -> np.ndarray:
    """Return a matrix of `n_targets` rows, accumulating row `source[i]` of `matrix` into row `target[i]`."""
    return np.array(
        [np.bincount(target, column.take(source), n_targets) for column in matrix.T],
        float,
    ).T
