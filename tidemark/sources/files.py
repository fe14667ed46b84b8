"""Opening landed files from executor code, by path or URI.

Executors open archives and peek at headers themselves, so paths must be
readable from every executor: local paths for a single machine, or any
file system pyarrow can reach (``s3://``, ``gs://``, ``hdfs://``) on a
cluster.
"""

from __future__ import annotations

from typing import BinaryIO


def local_path(path: str) -> str | None:
    """The local path of ``path`` if it names a local file, else None."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    if "://" not in path:
        return path
    return None


def open_binary(path: str) -> BinaryIO:
    """A seekable binary file object for a local path or a file-system URI."""
    local = local_path(path)
    if local is not None:
        return open(local, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)
