"""A small, crash-safe record of a job's progress."""

from __future__ import annotations

import json

from tallyglass.sources import filesystem
from tallyglass.sources.store import Store


class Journal:
    """Job state written alternately to two files, so a torn write leaves the previous entry intact.

    The cost of opening and writing the journal does not grow with the job's history.
    """

    def __init__(self, store: Store, name: str):
        self._spark = store.spark
        self._paths = [store.path(f"{name}_journal/{index}.json") for index in range(2)]
        valid_entries = [
            text
            for path in self._paths
            if (text := filesystem.read_text(self._spark, path)).endswith("\n")
        ]
        self._number, self.entry = max(map(json.loads, valid_entries), default=(0, {}))

    def record(self, **changes) -> None:
        """Atomically update the given fields of the entry. Values must be plain JSON types."""
        version = self._number + 1
        entry = self.entry | changes
        filesystem.write_text(
            self._spark, self._paths[version % 2], json.dumps([version, entry]) + "\n"
        )
        self._number, self.entry = version, entry
