"""Resolve a path or URI to a ``pyarrow.fs`` filesystem and a path inside it."""

from __future__ import annotations


def filesystem(path: str):
    """(filesystem, path) for local paths, 'file:' URIs and any URI pyarrow knows (s3://, gs://, hdfs://)."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path
