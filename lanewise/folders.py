"""Hadoop file system helpers and versioned output with atomic commits.

Jobs never delete or overwrite a file. A rerun writes a new numbered version alongside the old one and then
marks it as committed, so a job that fails partway leaves the last committed version intact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


class DataFile(NamedTuple):
    """A file's name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    changed_at: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directory if they don't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file or directory written by this run into `target_dir`, creating it if needed."""
    file_system, source = _resolve(spark, path)
    target = _resolve(spark, f"{target_dir}/{source.getName()}")[1]
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"could not move {path} to {target_dir}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Yield each file that Spark would read at `path`, listing directories lazily."""
    file_system, hadoop_path = _resolve(spark, path)

    def walk(status) -> Iterator[DataFile]:
        if status.isFile():
            yield DataFile(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            return
        for child in file_system.listStatus(status.getPath()):
            if not child.getPath().getName().startswith(("_", ".")):
                yield from walk(child)

    for root in file_system.globStatus(hadoop_path) or []:
        yield from walk(root)


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first file from `iter_data_files`, or None if there are no files."""
    return next((file.name for file in iter_data_files(spark, path)), None)


def parse_partition_number(path: str, name: str) -> int:
    """Parse the integer from the last `name=<number>` segment of a path."""
    return int(path.rpartition(f"/{name}=")[2].partition("/")[0])


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as `version=<n>` directories. Assumes a single writer at a time."""

    spark: SparkSession
    root: str

    def committed(self) -> list[str]:
        """Return the committed version directories, oldest first."""
        markers = glob_paths(self.spark, f"{self.root}/version=*/{COMMIT_MARKER}")
        version_dirs = [marker.rpartition("/")[0] for marker in markers]
        return sorted(
            version_dirs, key=lambda path: parse_partition_number(path, "version")
        )

    def latest(self) -> str | None:
        """Return the latest committed version directory, if any."""
        return next(reversed(self.committed()), None)

    def current(self) -> list[str]:
        """Return the directories that make up the current snapshot.

        This is the latest version or, for output with `name=value` partitions, each partition
        from the latest version that contains it.
        """
        versions = self.committed()
        partitions = {
            partition_dir.rpartition("/")[2]: partition_dir
            for version in versions
            for partition_dir in glob_paths(self.spark, f"{version}/*=*")
        }
        return list(partitions.values()) or versions[-1:]

    def begun(self) -> list[str]:
        """Return all version directories, including uncommitted ones."""
        return glob_paths(self.spark, f"{self.root}/version=*")

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the next version directory to write to, and commit it if the block exits without an error."""
        next_version = 1 + max(
            (parse_partition_number(path, "version") for path in self.begun()),
            default=0,
        )
        path = f"{self.root}/version={next_version}"
        yield path
        touch(self.spark, f"{path}/{COMMIT_MARKER}")


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version of the output at `path`, or `path` itself if it is unversioned."""
    versions = VersionedOutput(spark, path)
    latest = versions.latest()
    if latest is None and versions.begun():
        raise FileNotFoundError(f"no run has finished writing {path}")
    return latest or path
