"""Helpers for vectorized processing of partitions in small Arrow chunks, to bound memory use per task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


def in_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``n_bytes`` of ``column``, plus at most one row."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // n_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    passthrough_cols: Sequence[str],
    chunks: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = in_chunks,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``schema`` columns, whose values ``compute`` returns for each chunk."""
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *computed_schema]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            passthrough_arrays = [chunk[name] for name in passthrough_cols]
            yield pa.record_batch(
                [*passthrough_arrays, *map(pa.array, compute(chunk), arrow_types)],
                output_schema.names,
            )

    return df.mapInArrow(process_partition, output_schema)


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices of the given ``shape`` that ``aggregate_partition`` computes for each partition.

    The matrices are summed by row index in a shuffle, so only the total is collected to the driver.
    """
    sum_cols = [f"sum_{index}" for index in range(shape[1])]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.asarray(aggregate_partition(batches), np.float64)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T], ["index", *sum_cols]
        )

    partial_sums = df.mapInArrow(
        compute_partial_sums,
        ", ".join(["index bigint", *(f"{name} double" for name in sum_cols)]),
    )
    sums = (
        partial_sums.groupBy("index")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums["index"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in sum_cols]
    )
    return total


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums
