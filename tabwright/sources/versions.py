"""Append-only versioned directories: each write adds a version instead of overwriting data."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tabwright.storage import exists, list_names, write_text

_VERSION_NAME = re.compile(r"v([0-9]+)(?:-([\w.-]+))?")
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True, order=True)
class Version:
    """A single write, stored in a subdirectory such as ``v000002`` or ``v000002-label``."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """Manages numbered versions under one path. Concurrent writers are not supported.

    A version becomes visible only once its commit marker exists, so readers never see an in-progress
    or failed write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first. Commit markers are checked lazily."""
        return (
            version
            for version in reversed(self._attempts())
            if exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")
        )

    def latest(self) -> Version:
        """Return the latest committed version."""
        version = next(self.newest_first(), None)
        if version is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return version

    def commit(self, write_fn: Callable[[str], object], label: str = "") -> Version:
        """Call ``write_fn`` with the path of a new version, then write its commit marker."""
        number = max((attempt.number for attempt in self._attempts()), default=0) + 1
        name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"A label takes only letters, digits, '_', '.' and '-', got {label!r}."
            )
        version = Version(number, label, f"{self.path}/{name}")
        write_fn(version.path)
        write_text(self.spark, f"{version.path}/{_COMMIT_MARKER}", "")
        return version

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, list_names(self.spark, self.path))
        )
        return sorted(
            Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
            for match in matches
        )
