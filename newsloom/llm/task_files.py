"""Access to shared storage from inside a task, for data that is streamed and not shuffled."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a Hadoop URI on a shared mount, HDFS, S3, GCS or Azure."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def iter_parquet_tables(folder_uri: str) -> Iterator[pa.Table]:
    """The non-empty Parquet files in a folder, one at a time; none if the folder is missing."""
    system, folder = resolve_file_system(folder_uri)
    entries = system.get_file_info(FileSelector(folder, allow_not_found=True))
    for path in sorted(entry.path for entry in entries if entry.extension == "parquet"):
        with system.open_input_file(path) as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        if len(table):
            yield table
