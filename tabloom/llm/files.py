"""Plain files in storage that the driver and all executors share."""

from __future__ import annotations

import uuid
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop prints local paths as file:/a/b.
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file of a name that no other task or attempt uses, and its path."""
    system, path = _located(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_to_read(uri: str) -> pa.NativeFile:
    system, path = _located(uri)
    return system.open_input_stream(path, compression=None)


def remove_made(folder: str) -> None:
    """Remove a folder that this run has made, with all it holds."""
    system, path = _located(folder)
    if system.get_file_info(path).type != fs.FileType.NotFound:
        system.delete_dir(path)
