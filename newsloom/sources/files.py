"""File utilities for any file system that Spark is configured to use."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle: JavaObject = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system: JavaObject = self._handle.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._system.globStatus(self._handle))

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def file_sizes(self, limit: int) -> list[int]:
        """Return the sizes in bytes of up to `limit` files, listing this path recursively."""
        files = self._system.listFiles(self._handle, True)
        sizes = []
        while len(sizes) < limit and files.hasNext():
            sizes.append(files.next().getLen())
        return sizes

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        self._system.rename(self._handle, target._handle)


class NumberedFolders:
    """Directories `<prefix>-1`, `<prefix>-2`, ..., each committed atomically by a single writer.

    Requires a file system with atomic directory renames, such as HDFS or a POSIX mount.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        self._parent = parent
        self._prefix = prefix

    def __getitem__(self, number: int) -> Location:
        return self._parent / f"{self._prefix}-{number:010d}"

    def pattern_after(self, number: int) -> str:
        """Return a glob pattern matching existing and future directories numbered above `number`."""
        digits = f"{number:010d}"
        patterns = [
            f"{digits[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(digits)
            if digit != "9"
        ]
        return f"{self._parent.path}/{self._prefix}-{{{','.join(patterns)}}}"

    def last(self) -> int:
        """Return the highest number in use, or 0 if none. Uses binary search to avoid listing the parent."""
        low, high = 0, 1
        while self[high].exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self[mid].exists() else (low, mid)
        return low

    def claim(self, number: int, write_fn: Callable[[Location], None]) -> bool:
        """Run `write_fn` on a hidden staging directory and commit it as `number`; return False if taken."""
        token = f"_draft-{uuid.uuid4().hex}"
        staging_dir = self._parent / token
        target_dir = self[number]
        write_fn(staging_dir)
        (staging_dir / token).create_text("")
        if not target_dir.exists():
            staging_dir.rename(target_dir)
        # If two writers race, the second rename nests its staging directory inside the target.
        return (target_dir / token).is_file()
