"""Direct file I/O from tasks, for formats that have no Spark data source.

Paths are fully qualified Hadoop paths, such as `hdfs://host/folder` or `file:/folder`, and must be reachable from
every executor.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = (
        ("file", "", path) if path.startswith("/") else path.partition(":")
    )
    if scheme == "file":
        return LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@=')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading. Files on a mounted file system are memory-mapped for zero-copy reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def task_part_filename() -> str:
    """Return a file name for the current task that is stable across retries and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `name` on success.

    A lost executor therefore leaves no partial file visible to readers, and task retries don't create duplicates.
    """
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    fs.move(temp_path, f"{fs_path}/{name}")
