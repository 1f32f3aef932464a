"""File I/O at exact paths from within Spark tasks, since Spark's writers generate their own file names."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from os.path import abspath

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 16


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its filesystem and the path within that filesystem."""
    scheme, separator, rest = location.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), abspath(
            f"/{rest.lstrip('/')}" if separator else location
        )
    authority, _, path = (
        rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    )
    filesystem, root = _get_filesystem(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


@contextmanager
def whole_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and move it to ``location`` on success, so readers never see a partial write."""
    filesystem, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    file = filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES)
    try:
        with file:
            yield file
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@cache
def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)
