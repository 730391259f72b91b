"""File operations that the DataFrame API lacks, for any file system configured in Spark."""

import copy
from collections.abc import Iterable

from pyspark.sql import SparkSession

from docktide.threads import parallel_map

Move = tuple["Location", "Location"]


class Location:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._new_path(self._path, name))

    @property
    def path(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return self._at(self._path.getParent())

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, escaped URI, as reported in ``_metadata.file_path``."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def find(self, pattern: str) -> list["Location"]:
        """Return the paths under this one that match a glob pattern, in lexicographic order."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return [self._at(match.getPath()) for match in matches]

    def write_lines(self, lines: Iterable[str]) -> None:
        self.write_bytes("".join(f"{line}\n" for line in lines).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_file = self.parent / f"{self.name}.draft"
        stream = self._system.create(temp_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_lines(self) -> list[str]:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> list[Move]:
        """Move a file or directory without overwriting anything at the target.

        If the target directory already exists, return the child moves needed to merge into it.
        """
        if not target.exists():
            self._system.mkdirs(target.parent._path)
            if not self._system.rename(self._path, target._path):
                raise OSError(f"Could not move {self.path} to {target.path}")
        elif self._system.isDirectory(self._path):
            return [(child, target / child.name) for child in self.find("*")]
        return []

    def remove(self) -> None:
        """Delete recursively. Use only on a uniquely named directory the caller just created."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the Spark application exits."""
        self._system.deleteOnExit(self._path)

    def _at(self, hadoop_path) -> "Location":
        location = copy.copy(self)
        location._path = hadoop_path
        return location


def filter_existing(locations: Iterable[Location]) -> list[Location]:
    """Return the ``locations`` that exist, checking them in parallel."""
    return [
        *filter(
            None,
            parallel_map(lambda location: location.exists() and location, locations),
        )
    ]


def merge_all(moves: Iterable[Move]) -> None:
    """Merge each source into its target, running the moves at each directory level in parallel.

    An interrupted merge can be resumed by merging the remaining source files.
    """
    while nested_moves := parallel_map(lambda move: move[0].move_to(move[1]), moves):
        moves = [move for child_moves in nested_moves for move in child_moves]
