"""Helpers for processing Arrow batches in chunks to limit per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 512 * 1024
CHUNK_ROWS = 512

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * CHUNK_BYTES


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive, size-bounded slices of ``texts``. A text is never split; an oversized one gets its own chunk."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + CHUNK_BYTES, "right"
        )
        stop = int(min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to its ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of texts (see :func:`chunk_slices`)."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield func(texts[chunk])

    _limit_arrow_batch_bytes(SparkSession.active())
    return text_udf


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call ``df.mapInArrow`` with the batch size limited to a few megabytes."""
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless it is already configured.

    Spark's default allows 64 MB per batch, which can use several times that much off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per key value. The input must be sorted by the integer column ``key``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(group_start_mask(batch[key].to_numpy())).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    return (
        group
        for _, group in groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists_by_row(
    row_indices: np.ndarray, num_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values`` by ``row_indices`` into one list per row, preserving their order within each row."""
    offsets = counts_to_offsets(np.bincount(row_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(np.argsort(row_indices, kind="stable"))
    )


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes with their offsets.

    Nulls are treated as empty strings.
    """
    parts = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = counts_to_offsets(pc.binary_length(parts).to_numpy())
    return parts.buffers()[2][: offsets[-1]].to_pybytes(), offsets
