"""Parquet tables with incremental partition updates and atomic commits.

Each partition is stored in a few numbered slot directories, and the job's journal tracks which slots are live.
Writes always go to a free slot and become visible once committed to the journal. A crash therefore leaves the
last revision intact, and a retry overwrites the same slot. Slots are reused, so stale ones do not accumulate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.sources.journal import Journal
from tallyglass.sources.store import Store


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned table definition. Rows in each file are sorted by ``order`` to enable data skipping."""

    name: str
    schema: StructType | str
    partition: str
    order: tuple[str, ...] = ()


class Revision:
    """The last committed snapshot of a job's tables, plus the changes staged through this object."""

    def __init__(self, store: Store, job: str):
        self.store, self.job = store, job
        self._journal = Journal(store, job)
        # Bitmask of live slots, keyed by table name and partition value.
        self._live: dict[str, dict[str, int]] = deepcopy(
            self._journal.entry.get("live", {})
        )
        self._fixed = dict(self._journal.entry.get("fixed", {}))

    def fixed(self, name: str, default: object):
        """Return an immutable table layout setting, initializing it to ``default`` if it is not yet set."""
        return self._fixed.setdefault(name, default)

    def note(self, name: str, default: object = None):
        """Return the metadata value stored under ``name`` by an earlier ``commit``."""
        return self._journal.entry.get(name, default)

    def commit(self, **metadata) -> None:
        """Atomically commit all staged changes together with ``metadata``."""
        self._journal.record(
            live=deepcopy(self._live), fixed=dict(self._fixed), **metadata
        )

    def partitions(self, table: VersionedTable) -> list[str]:
        return [
            value for value, slots in self._live.get(table.name, {}).items() if slots
        ]

    def read(
        self, table: VersionedTable, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        selected_partitions = (
            self.partitions(table) if partitions is None else partitions
        )
        return self._read_slots(table, self._slots(table, selected_partitions))

    def replace(
        self, table: VersionedTable, partitions: Iterable, rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be derived from the table itself."""
        live_slots = self._slots(table, partitions)
        self._write(table, rows, live_slots, superseded=live_slots)

    def add(
        self,
        table: VersionedTable,
        partitions: Iterable,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        n_rows: int = 0,
    ) -> None:
        """Append ``rows`` to their partitions. ``merge_fn`` may combine rows that are compacted into one slot.

        Slots are compacted like carries in a binary counter (Bentley and Saxe, 1980). After n appends a
        partition has O(log n) slots, and each row has been rewritten at most log2(n) times.
        The ``n_rows`` estimate limits how many rows, new or compacted, one task has to sort.
        """
        live_slots = self._slots(table, partitions)
        slots_to_compact = {
            value: _lowest_free_slot_bit(slots) - 1
            for value, slots in live_slots.items()
        }
        existing_df = self._read_slots(table, slots_to_compact)
        if n_rows and any(slots_to_compact.values()):
            n_rows += existing_df.count()
        self._write(
            table,
            merge_fn(existing_df.unionByName(rows)),
            live_slots,
            slots_to_compact,
            n_rows,
        )

    def retain(self, table: VersionedTable, partitions: Iterable) -> None:
        """Keep the given partitions and drop all others from this revision."""
        self._live[table.name] = self._slots(table, partitions)

    def _slots(self, table: VersionedTable, partitions: Iterable) -> dict[str, int]:
        live_slots = self._live.get(table.name, {})
        return {value: live_slots.get(value, 0) for value in map(str, partitions)}

    def _read_slots(
        self, table: VersionedTable, slots_by_partition: Mapping[str, int]
    ) -> DataFrame:
        slot_dirs = [
            f"{table.partition}={value}/slot={1 << bit}"
            for value, slots in slots_by_partition.items()
            for bit in range(slots.bit_length())
            if slots >> bit & 1
        ]
        return self.store.read_folders(table.name, table.schema, slot_dirs)

    def _write(
        self,
        table: VersionedTable,
        rows: DataFrame,
        live_slots: Mapping[str, int],
        superseded: Mapping[str, int],
        n_rows: int = 0,
    ) -> None:
        if not live_slots:
            return
        target_slots = {
            value: _lowest_free_slot_bit(slots) for value, slots in live_slots.items()
        }
        slot_dirs = {
            value: f"{table.partition}={value}/slot={slot}"
            for value, slot in target_slots.items()
        }
        stale_files = self._files(table, slot_dirs.values())
        slot_map = F.map_from_arrays(
            F.lit(list(target_slots)), F.lit(list(target_slots.values()))
        )
        output_df = rows.withColumn(
            "slot", slot_map[F.col(table.partition).cast("string")]
        )
        self.store.replace_partitions(
            table.name, output_df, [table.partition, "slot"], table.order, n_rows
        )
        # A slot that received no rows may still contain stale files from an older revision.
        written_dirs = {
            "/".join(file.split("/")[-3:-1])
            for file in self._files(table, slot_dirs.values()) - stale_files
        }
        for value, slots in live_slots.items():
            new_slot_bit = target_slots[value] * (slot_dirs[value] in written_dirs)
            self._live.setdefault(table.name, {})[value] = (
                slots & ~superseded[value] | new_slot_bit
            )

    def _files(self, table: VersionedTable, slot_dirs: Iterable[str]) -> set[str]:
        return self.store.files(table.name, f"{{{','.join(slot_dirs)}}}")


def _lowest_free_slot_bit(slots: int) -> int:
    return ~slots & (slots + 1)
