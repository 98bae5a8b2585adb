"""File and ZIP I/O inside Spark tasks, for raw bytes that Spark data sources cannot copy.

Content is streamed in chunks, so a file may exceed executor memory. This module is pickled by
value with the tasks, so the package does not need to be installed on the executors.
"""

import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

from pyarrow import fs
from pyspark import cloudpickle

CHUNK_BYTES = 1 << 20

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported content.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ESCAPE_PREFIX = "%"
# Marks hashed file names. No percent-encoded name can start with this prefix.
DIGEST_PREFIX = "%="
_MAX_NAME_BYTES = 255


class StorageError(Exception):
    """A storage I/O failure. The task must be retried; the archive itself may be valid."""


def encode_file_name(file_name: str) -> str:
    """Encode a file name so that it is safe for Spark and the file system.

    Spark silently skips names that start with '_' or '.', cannot open those with a colon, and reads
    a micro-batch's files several times if any name contains a glob character. These rare names are
    percent-encoded and prefixed. A name too long for the file system is replaced by its hash plus
    its suffix, and the original name is stored in a hidden sidecar file.
    """
    name = file_name
    is_unsafe = name.startswith(("_", ".", _ESCAPE_PREFIX)) or not name.isprintable()
    if is_unsafe or not name or any(char in name for char in ":/\\*?[]{}"):
        name = _ESCAPE_PREFIX + quote(name, safe="")
    if len(name.encode()) > _MAX_NAME_BYTES:
        name = (
            DIGEST_PREFIX
            + hashlib.sha256(name.encode()).hexdigest()
            + name[-len(".csv") :]
        )
    return name


def _get_sidecar_name(name: str) -> str:
    return f".{name}.name"


def get_original_name(uri: str) -> str:
    """Return a stored file's original name, reversing `encode_file_name`."""
    folder, _, name = uri.rpartition("/")
    if name.startswith(DIGEST_PREFIX):
        return b"".join(
            iter_chunks(open_file(f"{folder}/{_get_sidecar_name(name)}"))
        ).decode()
    return unquote(name[1:]) if name.startswith(_ESCAPE_PREFIX) else name


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/{quote(path)}")


def list_folder(uri: str) -> Iterator[str]:
    """Yield the names of the non-hidden files in a folder, including empty files."""
    filesystem, path = _resolve_uri(uri)
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.is_file and not entry.base_name.startswith(("_", ".")):
            yield entry.base_name


def open_file(uri: str) -> BinaryIO:
    """Open a file as a buffered binary stream."""
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path))


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a stream's content in chunks, then close the stream."""
    with stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def fingerprint(chunks: Iterable[bytes]) -> dict:
    """Compute the total size and SHA-256 digest of the chunks."""
    digest, size = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def put_file(folder_uri: str, file_name: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, overwriting any file with the same name.

    The data goes to a hidden temporary file first, so a failed or duplicate task attempt never
    exposes a partial file.
    """
    filesystem, folder = _resolve_uri(folder_uri)
    filesystem.create_dir(folder)
    encoded_name = encode_file_name(file_name)
    if encoded_name.startswith(DIGEST_PREFIX):
        _write_atomically(
            filesystem, folder, _get_sidecar_name(encoded_name), [file_name.encode()]
        )
    _write_atomically(filesystem, folder, encoded_name, chunks)


def _write_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, chunks: Iterable[bytes]
) -> None:
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    output_stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with output_stream:
            for chunk in chunks:
                output_stream.write(chunk)
        filesystem.move(temp_path, f"{folder}/{name}")
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


class _StoredArchive(io.RawIOBase):
    """A seekable file that raises `StorageError` to distinguish I/O failures from corruption."""

    def __init__(self, uri: str):
        self._position = 0
        self._file = None
        try:
            filesystem, path = _resolve_uri(uri)
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()
        except (OSError, ValueError) as error:
            raise StorageError(uri) from error

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("the archive points before its own start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        size = remaining if size < 0 else min(size, remaining)
        try:
            data = self._file.read_at(size, self._position) if size else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(data)
        return data

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


@contextmanager
def open_archive(source: str | bytes) -> Iterator[zipfile.ZipFile]:
    """Open a ZIP archive from a URI or raw bytes."""
    stream = _StoredArchive(source) if isinstance(source, str) else io.BytesIO(source)
    with stream, zipfile.ZipFile(stream) as archive:
        yield archive


cloudpickle.register_pickle_by_value(sys.modules[__name__])
