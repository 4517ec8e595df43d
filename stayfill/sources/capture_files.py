"""Read and write capture files (one JSON document each) as a DataFrame of ``file_name`` and ``json_text``.

Executors list and read the files through PyArrow file systems. Spark's own listing would collect all names on the
driver, ignore those starting with an underscore or a dot, and skip empty files, which must count as invalid captures.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import cache, partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayfill.runtime import runs_on_executors
from stayfill.sources.folders import Folder

# Marks a directory exported from a table. File names are percent-encoded, and long ones span nested directories.
_UNPACKED_MARKER = "_UNPACKED"
_HIDDEN_PREFIX_PATTERN = re.compile(r"\A[._]")
_MAX_NAME_LENGTH = 250
_CONTINUATION_MARKER = "%/%"
_FILES_PER_BATCH = 256


def read_capture_folder(
    spark: SparkSession, path: str, pattern: str = "*.json"
) -> DataFrame:
    """Recursively read each matching file into one row, using its path relative to ``path`` as ``file_name``."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no capture folder {path}")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = spark.range(1, numPartitions=1).select(
        lit("").alias("path"), lit(True).alias("is_folder")
    )
    entries = root.mapInArrow(
        partial(_expand_directories, folder.uri(), False), root.schema
    ).repartition(tasks, "path")
    files = entries.mapInArrow(
        partial(_expand_directories, folder.uri(), True), root.schema
    ).repartition(tasks, "path")
    read_partition = partial(
        _read_files, folder.uri(), pattern, folder.has(_UNPACKED_MARKER)
    )
    return files.mapInArrow(read_partition, "file_name STRING, json_text STRING")


def write_capture_folder(captures: DataFrame, path: str) -> None:
    """Write one file per capture to a new directory, using subdirectories that can be listed in parallel.

    Task retries overwrite the same files.
    """
    folder = Folder(captures.sparkSession, path)
    folder.create_text(_UNPACKED_MARKER, "")
    file_counts = captures.mapInArrow(
        partial(_write_files, folder.uri()), "files BIGINT"
    )
    file_counts.write.save(format="noop", mode="append")


@runs_on_executors
def _expand_directories(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory row into its direct children, or into all descendant files if ``recursive``."""
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for path in batch["path"].filter(is_folder).to_pylist():
            listing = fs.get_file_info(
                pyarrow.fs.FileSelector(
                    f"{root}/{path}".rstrip("/"), recursive=recursive
                )
            )
            entries = [entry for entry in listing if entry.is_file or not recursive]
            columns = [
                [entry.path[len(root) + 1 :] for entry in entries],
                [not entry.is_file for entry in entries],
            ]
            yield pa.record_batch(columns, schema=batch.schema)


@runs_on_executors
def _read_files(
    uri: str, pattern: str, unpacked: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)

    def read_text(path: str) -> str:
        with fs.open_input_file(f"{root}/{path}") as file:
            return file.read().decode(errors="replace")

    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            paths = batch["path"][offset : offset + _FILES_PER_BATCH].to_pylist()
            files = (
                [(_decode_file_name(path), path) for path in paths if "/" in path]
                if unpacked
                else zip(paths, paths)
            )
            if records := [
                (name, read_text(path))
                for name, path in files
                if fnmatchcase(name, pattern)
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*records))), ["file_name", "json_text"]
                )


@runs_on_executors
def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = pyarrow.fs.FileSystem.from_uri(uri)
    output_dir = f"{output_dir}/part-{TaskContext.get().partitionId():05d}"
    ensure_dir = cache(fs.create_dir)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["json_text"]):
            path = f"{output_dir}/{_encode_file_name(name)}"
            ensure_dir(path.rpartition("/")[0])
            with fs.open_output_stream(path, compression=None) as stream:
                stream.write(text.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _encode_file_name(name: str) -> str:
    """Encode an arbitrary file name as a relative ASCII path that is safe from path traversal."""
    escaped = _HIDDEN_PREFIX_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", quote(name, safe="")
    )
    segments = [
        escaped[start : start + _MAX_NAME_LENGTH]
        for start in range(0, len(escaped), _MAX_NAME_LENGTH)
    ]
    return _CONTINUATION_MARKER.join(segments) or _CONTINUATION_MARKER


def _decode_file_name(path: str) -> str:
    return unquote(path.partition("/")[2].replace(_CONTINUATION_MARKER, ""))
