"""Files that tasks write and read directly, for formats Spark has no writer for."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``: a shared mount, or any store that Arrow can open."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str):
    """Open a new file in ``folder`` for writing; yields (name, stream).

    Every attempt of a task writes a file of its own.  A reader goes by the names
    that finished tasks return, so what a lost attempt left behind is never read.
    """
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as stream:
        yield name, stream
