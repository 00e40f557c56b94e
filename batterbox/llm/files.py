"""Files on shared storage, opened by tasks."""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; file:/x and /x are local."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def reader(uri: str):
    system, path = locate(uri)
    return system.open_input_file(path)


def writer(uri: str):
    system, path = locate(uri)
    system.create_dir(path.rsplit("/", 1)[0])
    return system.open_output_stream(path, compression=None)
