"""Replace outputs atomically by publishing a new version alongside the old one.

Overwriting a directory deletes the old output before the new one exists. Instead, each write goes
to a new numbered directory, such as ``000003-full``, and becomes visible only once its commit
marker is written. An interrupted job therefore leaves the previous version current.
"""

import re
from collections.abc import Container, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from clicksieve.sources.folder import Folder, OwnFolder

FULL = "full"
MARKER = "_PUBLISHED"

_NAME = re.compile(r"(\d+)-([a-z]+)(?:-(\d+))?")


class Version(NamedTuple):
    """Metadata for one write. ``position`` is the writer's input offset, if it tracks one."""

    number: int
    kind: str
    position: int | None
    name: str


class Versions:
    """Manage the versions in a directory. Concurrent writers are not supported."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._known_published: set[Version] = set()
        self._made: dict[Version, OwnFolder] = {}

    def published(self) -> list[Version]:
        """Return the published versions, oldest first."""
        all_versions = self._listed()
        self._known_published.update(
            version
            for version in set(all_versions) - self._known_published
            if (self.folder / f"{version.name}/{MARKER}").exists()
        )
        return [version for version in all_versions if version in self._known_published]

    def latest(self) -> Folder:
        """Return the directory of the latest published version."""
        published = self.published()
        if not published:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self.folder / published[-1].name

    @contextmanager
    def publish(
        self, kind: str = FULL, position: int | None = None
    ) -> Iterator[Folder]:
        """Yield an empty directory and publish it if the context exits without an error."""
        number = max((version.number for version in self._listed()), default=0) + 1
        name = f"{number:06d}-{kind}" + ("" if position is None else f"-{position}")
        version_dir = self._made[Version(number, kind, position, name)] = (
            self.folder.make(name)
        )
        yield version_dir
        version_dir.write_text(MARKER, "")

    def remove_own_before(self, number: int, exclude: Container[Version] = ()) -> None:
        """Delete versions older than ``number``, but only those written by this instance."""
        for version in [
            v for v in self._made if v.number < number and v not in exclude
        ]:
            self._made.pop(version).remove()
            self._known_published.discard(version)

    def _listed(self) -> list[Version]:
        matches = filter(None, map(_NAME.fullmatch, self.folder.names()))
        versions = [
            Version(int(m[1]), m[2], int(m[3]) if m[3] else None, m[0]) for m in matches
        ]
        return sorted(versions, key=lambda version: version.number)
