"""Resolving file URIs as Spark writes them to a ``pyarrow`` filesystem."""

from __future__ import annotations


def filesystem_for(uri: str):
    """(filesystem, path) for a URI or a plain local path.

    Spark writes local files as ``file:/path``; other schemes (``hdfs://``,
    ``s3://``, ...) go to the matching ``pyarrow`` filesystem.
    """
    from pyarrow import fs
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
