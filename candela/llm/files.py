"""Opening files in any storage that Spark's own paths name."""

from __future__ import annotations

import re

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path inside it."""
    uri = re.sub(r"^file:/+", "/", uri)
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def publish(uri: str, attempt: str, parts: list[bytes]) -> None:
    """Write a file under a name of this attempt's own and move it into place.

    A task that runs again replaces its file by an equal one, and readers never
    see half of it.
    """
    files, path = storage(uri)
    folder, _, name = path.rpartition("/")
    files.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}.{attempt}"
    with files.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    files.move(draft, path)
