"""Binary files in a folder that every executor can reach.

Spark writes tables; formats such as WARC or token shards are written by the
tasks themselves.  A task that is run again writes under a new name, and only
the names that its successful attempt returns are used.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file URI, or of a plain local path."""
    if re.match(r"file:/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


class NewFile:
    """A file under a fresh name in ``folder``; ``uri`` names it once it is closed."""

    def __init__(self, folder: str, stem: str, suffix: str):
        self.uri = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
        system, path = locate(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(path, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._out.close()


def read_file(uri: str) -> bytes:
    system, path = locate(uri)
    with system.open_input_stream(path, compression=None) as source:
        return source.read()
