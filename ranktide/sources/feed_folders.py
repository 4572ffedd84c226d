"""Read and write files in a directory-per-feed layout: ``<root>/<feed_id>/<file_path>``.

Jobs process files as DataFrame rows. These functions convert between the two representations.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    make_valid_utf8,
    regexp_extract,
    xxhash64,
)

from ranktide.functions.times import to_utc_ntz
from ranktide.sources.folders import SharedPath

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def has_feed_folders(root: SharedPath) -> bool:
    """Return whether ``root`` uses the directory-per-feed layout."""
    return any(re.fullmatch(r"-?\d+", child.name) for child in root.children())


def read_files(
    root: SharedPath, time_column: str, streaming: bool = False
) -> DataFrame:
    """Read one row per file: ``file_id``, ``feed_id``, ``file_path``, modification time (UTC) and ``file_text``.

    Use ``time_column="arrived_at"`` for the ``snapshot_files`` schema and ``"written_at"`` for the
    ``result_files`` schema. Files outside a feed directory are skipped.
    """
    reader = root.spark.readStream if streaming else root.spark.read
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(str(root))
    )
    path_pattern = rf"\A\Q{root.absolute()}\E/(-?\d+)/(.+)"
    parsed_files = files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        regexp_extract("path", path_pattern, 1).try_cast("bigint").alias("feed_id"),
        regexp_extract("path", path_pattern, 2).alias("file_path"),
        to_utc_ntz(col("modificationTime")).alias(time_column),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )
    return parsed_files.where(col("feed_id").isNotNull())


def write_files(files: DataFrame, root: SharedPath) -> None:
    """Write each row's ``file_text`` to ``<root>/<feed_id>/<file_path>``. ``(feed_id, file_path)`` must be unique.

    Spark's writers cannot set file names, so tasks write through Arrow's file system API. Each file is written
    under a hidden temporary name and then renamed, so readers never see a partial file and task retries are safe.
    """
    root.make_folder()
    root_uri = re.sub(r"^file:", "", re.sub(r"^s3[an]:", "s3:", str(root.absolute())))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        temp_name = f".draft-{uuid.uuid4().hex}"
        created_dirs = set()
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leaves its feed's folder")
                parent_dir = posixpath.dirname(f"{base_path}/{path}")
                if parent_dir not in created_dirs:
                    file_system.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                with file_system.open_output_stream(
                    f"{parent_dir}/{temp_name}"
                ) as stream:
                    stream.write(content)
                file_system.move(f"{parent_dir}/{temp_name}", f"{base_path}/{path}")
            yield batch.select(["path"])

    contents = files.select(
        concat_ws("/", "feed_id", "file_path").alias("path"),
        col("file_text").cast("binary").alias("content"),
    )
    contents.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()
