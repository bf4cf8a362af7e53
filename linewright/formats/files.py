"""File-system access from Spark tasks, for files a job reads by seeking or publishes itself.

Paths may be plain local paths, ``file:`` URIs or any URI that
``pyarrow.fs.FileSystem.from_uri`` understands (HDFS, S3, GCS).
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it."""
    if uri.startswith("file:"):
        path = "/" + uri[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def exists(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def size_of(fs: pafs.FileSystem, path: str) -> int | None:
    """Size in bytes, or ``None`` if there is no such file."""
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return None
    return info.size


def list_names(fs: pafs.FileSystem, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it does not exist."""
    return [i.base_name for i in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))]


def publish(fs: pafs.FileSystem, path: str, data: bytes, overwrite: bool = False) -> bool:
    """Write ``data`` whole to ``path`` through ``<path>.tmp`` and a rename.

    A leftover ``<path>.tmp`` from a stopped run is replaced.  Unless
    ``overwrite``, an existing non-empty ``path`` is left untouched and
    ``False`` is returned.  Readers never see a partly written file.
    """
    if not overwrite and (size_of(fs, path) or 0) > 0:
        return False
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    # Each attempt writes a file of its own and renames it once whole, so that two
    # attempts never write to the same one.
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    with fs.open_input_stream(tmp) as back:
        if back.read() != data:
            raise OSError(f"temporary file {tmp} changed while being published")
    leftover = f"{path}.tmp"
    fs.move(tmp, leftover)
    try:
        fs.move(leftover, path)
    except OSError:
        # Another attempt has just published the same bytes.
        if not size_of(fs, path):
            raise
        return False
    return True


def modified_at(fs: pafs.FileSystem, path: str) -> float:
    """Seconds since 1970 at which a file was last written; 0 if unknown."""
    info = fs.get_file_info(path)
    return info.mtime_ns / 1e9 if info.mtime_ns else 0.0


def read_bytes(uri: str) -> bytes:
    """The whole content of a file."""
    fs, path = resolve(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


class SeekableFile:
    """A context manager giving ``len`` and slicing over an open file (see ``lzop.FileBytes``)."""

    def __init__(self, uri: str):
        self.fs, self.path = resolve(uri)

    def __enter__(self):
        from linewright.formats.lzop import FileBytes

        self.f = self.fs.open_input_file(self.path)
        return FileBytes(self.f, self.f.size())

    def __exit__(self, *exc) -> None:
        self.f.close()
