"""Files that tasks write and read on the shared storage, by path or URI."""

from __future__ import annotations

import uuid

from pyarrow import fs

from loanflow.session import join_path, local_path


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    local = local_path(path)
    return (fs.LocalFileSystem(), local) if local else fs.FileSystem.from_uri(path)


def new_file(folder: str, part: int, ending: str) -> str:
    """A name of its own for every attempt, so a repeated or speculative task never touches another's file."""
    return join_path(folder, f"part-{part:06d}-{uuid.uuid4().hex[:12]}.{ending}")


def create(path: str):
    """An output stream; folders that are missing are made."""
    system, name = locate(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def open_for_ranges(path: str):
    system, name = locate(path)
    return system.open_input_file(name)


def open_stream(path: str):
    system, name = locate(path)
    return system.open_input_stream(name, compression=None, buffer_size=1 << 20)
