"""Multi-member gzip files. Each member is compressed independently and can be fetched with a single range read."""

import re
import uuid
import zlib
from contextlib import ExitStack

from pyarrow import fs

_GZIP_WBITS = 31


class MemberWriter(ExitStack):
    """Appends gzip members to files in a folder, rolling over to a new file once one reaches ``file_bytes``.

    Every file gets a unique random name, so failed or duplicate task attempts are safe: their files are never
    referenced.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: int, compression_level: int = 4
    ) -> None:
        super().__init__()
        self._store, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._level = compression_level
        self._name = self._stream = None

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write a member and return its file name, offset and length."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.close()
            self._store.create_dir(self._folder)
            self._name = f"{uuid.uuid4().hex}{self._suffix}"
            stream = self._store.open_output_stream(
                f"{self._folder}/{self._name}", compression=None
            )
            self._stream = self.enter_context(stream)
        offset = self._stream.tell()
        return (
            self._name,
            offset,
            self._stream.write(zlib.compress(content, self._level, _GZIP_WBITS)),
        )


class MemberReader(ExitStack):
    """Reads gzip members from files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        super().__init__()
        self._store, self._folder = _resolve_filesystem(folder)
        self._name = self._file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. A corrupt member fails its gzip checksum."""
        if name != self._name:
            self.close()
            self._name, self._file = name, self.enter_context(
                self._store.open_input_file(f"{self._folder}/{name}")
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
