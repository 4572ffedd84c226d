"""A memory-mapped string lookup table, stored as sorted arrays of 64-bit key digests.

Spark builds the table in shards of bounded size, one file each, and distributes the files to every executor. An
executor's workers share one copy through the page cache, and a lookup touches only the pages a binary search visits.

Each file holds little-endian 64-bit integers followed by text: the shard id, the entry count, the digests in
ascending order, the values, the key offsets, and the keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from ranktide.llm.batches import concat_text_bytes, concat_ranges
from ranktide.sources.workspace import new_temp_folder

ABSENT = -1
SHARD_BYTES = 64 * 1024**2
MAX_TABLE_BYTES = 16 * 1024**3

_ENTRY_BYTES = 24


@dataclass(frozen=True)
class DigestTable:
    """A published table's file names in ``SparkFiles`` and its shard count. Empty shards have no file."""

    files: tuple[str, ...]
    shards: int

    def look_up(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``ABSENT``. Call this inside a task.

        Keys are compared as well as digests to rule out hash collisions.
        """
        values = np.full(len(keys), ABSENT)
        for shard, stored_digests, stored_values, stored_keys in filter(
            None, map(_mmap_shard, self.files)
        ):
            query_indices = np.flatnonzero(digests % self.shards == shard)
            starts = np.searchsorted(stored_digests, digests[query_indices], "left")
            match_counts = (
                np.searchsorted(stored_digests, digests[query_indices], "right")
                - starts
            )
            query_indices = np.repeat(query_indices, match_counts)
            entry_indices = concat_ranges(starts, match_counts)
            is_match = pc.equal(
                keys.take(query_indices).cast(pa.large_binary()),
                stored_keys.take(entry_indices),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            values[query_indices[is_match]] = stored_values[entry_indices[is_match]]
        return values


def publish_table(
    entries: DataFrame, digest: Callable[[Column], Column], shard_bytes: int
) -> DigestTable:
    """Build a lookup table in shared storage and distribute it to the executors.

    ``entries`` must have a unique ``key`` and a non-negative ``value``. Every executor stores the table on local
    disk, so tables larger than ``MAX_TABLE_BYTES`` are rejected.
    """
    spark = entries.sparkSession
    total_bytes = entries.agg(F.sum(octet_length("key") + _ENTRY_BYTES)).first()[0]
    if not total_bytes:
        return DigestTable((), 1)
    if total_bytes > MAX_TABLE_BYTES:
        raise ValueError(
            f"a table of {total_bytes} bytes is too large to hand to every executor"
        )
    num_shards = -(-total_bytes // shard_bytes)

    hashed = entries.select(
        "key", col("value").cast("long"), digest(col("key")).alias("digest")
    )
    hashed = hashed.withColumn("shard", pmod("digest", lit(num_shards)))
    serialized = hashed.groupBy("shard").applyInArrow(
        _serialize_shard, "shard long, content binary"
    )
    folder = new_temp_folder(spark, "digests")
    # The text writer preserves the raw bytes. Its trailing newline falls after the last key and is ignored.
    serialized.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(str(folder), "none")

    files = folder.glob("part-*")
    for file in files:
        spark.sparkContext.addFile(str(file))
    return DigestTable(tuple(file.name for file in files), num_shards)


def _serialize_shard(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("digest")
    keys, offsets = concat_text_bytes(entries["key"].combine_chunks())
    shard = entries["shard"][0].as_py()
    int_fields = np.concatenate(
        [[shard, len(entries)], entries["digest"], entries["value"], offsets]
    )
    return pa.table(
        {"shard": [shard], "content": [int_fields.astype("<i8").tobytes() + keys]}
    )


def _mmap_shard(name: str) -> tuple[int, np.ndarray, np.ndarray, pa.Array] | None:
    """Return zero-copy views of a shard file's sections, or None for the empty file left by a writer with no shard."""
    with pa.memory_map(SparkFiles.get(name)) as file:
        content = file.read_buffer()
    if not content.size:
        return None
    shard, count = np.frombuffer(content, "<i8", 2).tolist()
    int_fields = np.frombuffer(content, "<i8", 3 + 3 * count)
    digests, values, offsets = np.split(int_fields[2:], [count, 2 * count])
    keys = pa.Array.from_buffers(
        pa.large_binary(),
        count,
        [None, pa.py_buffer(offsets), content[int_fields.nbytes :]],
    )
    return shard, digests, values, keys
