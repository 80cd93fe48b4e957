"""Convert between equal-length array columns and NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit rows per chunk so that temporary arrays stay small regardless of the Arrow batch size.
_CHUNK_ROWS = 1024
_CODEC = "zstd"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to lists, or split flat values into lists of the given lengths."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def map_vectors(
    func: Callable[[np.ndarray], pa.Array], return_type: str, column: str = "vector"
) -> Column:
    """Apply `func` to an array column as an Arrow UDF, passing each chunk of rows as a matrix."""

    def apply(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _CHUNK_ROWS)
        chunks = (to_matrix(vectors.slice(start, _CHUNK_ROWS)) for start in starts)
        return pa.concat_arrays([func(chunk) for chunk in chunks])

    return F.arrow_udf(apply, return_type)(column)


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Losslessly compress each vector into a binary value that is opaque to Spark.

    A byte shuffle first groups the bytes of the vector's elements by position. Counts and other
    low-precision values then produce long runs of zeros, which compress well.
    """
    codec = pa.Codec(_CODEC)
    byte_planes = (
        np.ascontiguousarray(vectors, float)
        .view(np.uint8)
        .reshape(len(vectors), -1, 8)
        .mT
    )
    return pa.array(
        [codec.compress(row.tobytes(), asbytes=True) for row in byte_planes],
        pa.binary(),
    )


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decompress a non-empty column of packed vectors into a matrix with `width` columns."""
    codec = pa.Codec(_CODEC)
    rows = [
        codec.decompress(row, 8 * width, asbytes=True) for row in packed.to_pylist()
    ]
    byte_planes = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), 8, width)
    return byte_planes.mT.copy().view(float).reshape(len(rows), width)
