"""Run NumPy code over text columns in chunks of bounded size.

Variable-length sequences, such as the texts in a chunk, are stored as one flat array plus
`offsets`: sequence `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from townscope.functions.columns import quote_identifier

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

_CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 32
_GROUPED_BATCH_ROWS = 5_000


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks holding about 512 KiB of `column` each."""
    for batch in filter(len, batches):
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_sizes = length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // _CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that rows with the same numeric key in `column` share a batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= _GROUPED_BATCH_ROWS:
            last_group_start = run_offsets(batch[column].to_numpy())[-2]
            if last_group_start:
                yield pa.concat_batches(
                    [*pending[:-1], batch.slice(0, last_group_start)]
                )
                pending = [batch.slice(last_group_start)]
    if pending:
        yield pa.concat_batches(pending)


def add_columns(
    df: DataFrame,
    column: str,
    added_ddl: str,
    kernel: Kernel,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns declared in `added_ddl` by applying `kernel` to chunks of `column`.

    Spark cannot prune columns through Python code, so pass `keep` if only some are needed.
    """
    schema = StructType.fromDDL(added_ddl)
    passthrough_df = (
        df if keep is None else df.select(*map(quote_identifier, keep))
    ).drop(*schema.names)
    input_cols = list(dict.fromkeys([*passthrough_df.columns, column]))
    source_col = f"_{input_cols.index(column)}"
    num_kept = len(passthrough_df.columns)
    fields = to_arrow_schema(schema)
    # Alias columns by position, since Python tasks do not support arbitrary column names.
    input_df = df.select(
        *(
            F.col(quote_identifier(name)).alias(f"_{i}")
            for i, name in enumerate(input_cols)
        )
    )
    output_schema = StructType([*input_df.schema[:num_kept], *schema])

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, source_col):
            results = zip(kernel(chunk[source_col]), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            yield pa.record_batch(
                [*chunk.columns[:num_kept], *arrays], output_schema.names
            )

    return input_df.mapInArrow(apply_kernel, output_schema).toDF(
        *passthrough_df.columns, *schema.names
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the offsets of sequences with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and its position within it."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def token_bounds(
    token_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values within each text."""
    is_boundary = np.ones(len(token_mask) + 1, bool)
    is_boundary[1:-1] = token_mask[1:] != token_mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(token_mask[boundaries[:-1]])
    return boundaries[token_runs], boundaries[token_runs + 1]


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array with one list per row from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
