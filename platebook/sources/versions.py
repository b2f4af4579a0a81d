"""The warehouse commit log: numbered manifest files that record the contents of each version."""

import json
from contextlib import suppress
from functools import lru_cache
from pathlib import PurePosixPath
from typing import Any

from platebook.sources.folders import Folder

Version = dict[str, dict[str, Any]]
"""A manifest: ``parts`` lists each table's directories and ``notes`` holds the metadata committed with them."""

_VERSION_FILE_GLOB = "_versions/*.json"


class ConcurrentChangeError(RuntimeError):
    """Raised when another job has concurrently committed a change to the same table."""


class VersionLog:
    """The version files under a root directory. The highest-numbered file is the current version."""

    def __init__(self, root: Folder):
        self._root = root
        self._last_seen = 0
        # Version files are immutable, so they are safe to cache.
        self._text_of = lru_cache(maxsize=1)(root.read_text)

    def exist(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest_number() > 0

    def latest(self) -> Version:
        """Return the current version."""
        return self._read(self._latest_number())

    def publish(self, base: Version, new: Version) -> None:
        """Commit the entries changed between ``base`` and ``new``, preserving other jobs' concurrent commits."""
        changes = [
            (section, key)
            for section in new
            for key in new[section]
            if new[section][key] != base[section].get(key)
        ]
        while changes:
            number = self._latest_number()
            version = self._read(number)
            for section, key in changes:
                if version[section].get(key) != base[section].get(key):
                    raise ConcurrentChangeError(
                        f"{key} in {self._root.uri} was changed by another job"
                    )
                version[section][key] = new[section][key]
            with suppress(FileExistsError):
                self._root.create_text(
                    _version_file_name(number + 1), json.dumps(version)
                )
                return

    def superseded(self) -> list[str]:
        """Return the URIs of all version files except the current one."""
        return [
            f"{self._root.uri}/{name}"
            for name in self._root.find(_VERSION_FILE_GLOB)[:-1]
        ]

    def _latest_number(self) -> int:
        """Return the latest version number, listing the directory once and then only probing for newer files."""
        number = self._last_seen
        if not self._root.has(_version_file_name(number)):
            number = max(
                (
                    int(PurePosixPath(name).stem)
                    for name in self._root.find(_VERSION_FILE_GLOB)
                ),
                default=0,
            )
        while self._root.has(_version_file_name(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _read(self, number: int) -> Version:
        return (
            json.loads(self._text_of(_version_file_name(number)))
            if number
            else {"parts": {}, "notes": {}}
        )


def _version_file_name(number: int) -> str:
    return _VERSION_FILE_GLOB.replace("*", f"{number:010d}")
