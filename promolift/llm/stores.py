"""Binary files in a shared folder, written and read by tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path within it."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def new_file(folder: str, suffix: str):
    """A stream to a file that no other attempt of any task writes, and its URI.

    A task returns the URIs of what it wrote, so files of failed or repeated
    attempts are named nowhere and never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = opened(uri)
    store.create_dir(path.rsplit("/", 1)[0])
    return store.open_output_stream(path, compression=None), uri


def read_range(uri: str, offset: int, size: int | None = None) -> bytes:
    """Bytes of a file from an offset, up to its end if no size is given."""
    store, path = opened(uri)
    with store.open_input_file(path) as f:
        f.seek(offset)
        return f.read(size)
