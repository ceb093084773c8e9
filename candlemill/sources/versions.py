"""Atomic output replacement using versioned directories.

Spark's overwrite mode deletes existing files first, so a failed job loses both the old and the new
output. Here each write goes to a new numbered subdirectory and becomes visible only once an empty
commit marker is written next to it. A long-running writer can expire its own versions; all others
remain until the storage retention policy removes them. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, substr, substring_index

from candlemill.sources import folders

FULL = "full"
_COMMIT_MARKER = ".committed"
_VERSION_NAME_PATTERN = re.compile(
    rf"v(?P<number>\d{{8,}})_(?P<label>[\w-]+)(?P<marker>{re.escape(_COMMIT_MARKER)})?"
)


@dataclass(frozen=True, order=True)
class Version:
    """The sequence number, label and directory of a single write."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions. Only committed versions are visible to readers."""

    spark: SparkSession
    path: str
    _published: set[Version] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def is_versioned(self) -> bool:
        """Return whether the directory contains any version, committed or not."""
        return bool(self._names())

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(
            self._version(int(match["number"]), match["label"])
            for match in self._names()
            if match["marker"]
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def current(self) -> Version:
        """Return the latest committed version; raise ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return latest

    @contextmanager
    def publish(self, label: str = FULL) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', not {label!r}"
            )
        last_number = max((int(match["number"]) for match in self._names()), default=0)
        version = self._version(last_number + 1, label)
        yield version
        folders.write_text(self.spark, version.path + _COMMIT_MARKER)
        self._published.add(version)

    def expire(self, versions: Iterable[Version]) -> None:
        """Delete the given versions, skipping any that this instance did not publish."""
        for version in sorted(self._published.intersection(versions)):
            for path in (version.path + _COMMIT_MARKER, version.path):
                fs, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
            self._published.remove(version)

    def _names(self) -> list[re.Match]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, folders.list_names(self.spark, self.path)
        )
        return [match for match in matches if match]

    def _version(self, number: int, label: str) -> Version:
        return Version(number, label, folders.join(self.path, f"v{number:08d}_{label}"))


def extract_version_number(file_path: Column) -> Column:
    """Extract the version number from the name of a file's parent directory."""
    version_prefix = substring_index(substring_index(file_path, "/", -2), "_", 1)
    return substr(version_prefix, lit(2)).cast("int")
