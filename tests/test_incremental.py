from pathlib import Path

from tallyglass.session import create_local_df
from tallyglass.sources.incremental import VersionedTable, Revision
from tallyglass.sources.journal import Journal
from tests.comparing import rows_of

NUMBERS_TABLE = VersionedTable("numbers", "part int, value int", "part")


def numbers(spark, *rows):
    return create_local_df(spark, rows, NUMBERS_TABLE.schema)


def test_truncated_journal_entry_falls_back_to_previous_entry(store):
    journal = Journal(store, "job")
    journal.record(step=1, kept="yes")
    journal.record(step=2)
    assert Journal(store, "job").entry == {"step": 2, "kept": "yes"}

    latest_entry_path = Path(store.path("job_journal/0.json"))
    latest_entry_path.write_text(latest_entry_path.read_text()[:-5])
    assert Journal(store, "job").entry["step"] == 1
    Journal(store, "job").record(step=3)
    assert Journal(store, "job").entry["step"] == 3


def test_readers_see_only_committed_revisions(spark, store):
    revision = Revision(store, "job")
    revision.replace(NUMBERS_TABLE, [1, 2], numbers(spark, (1, 10), (2, 20)))
    revision.commit()
    revision.replace(
        NUMBERS_TABLE,
        [2],
        revision.read(NUMBERS_TABLE, [2]).selectExpr("part", "value + 1 AS value"),
    )
    assert rows_of(Revision(store, "job").read(NUMBERS_TABLE)) == [(1, 10), (2, 20)]
    revision.commit()
    assert rows_of(Revision(store, "job").read(NUMBERS_TABLE)) == [(1, 10), (2, 21)]

    revision.replace(NUMBERS_TABLE, [2], numbers(spark))
    assert rows_of(revision.read(NUMBERS_TABLE)) == [(1, 10)]


def test_repeated_appends_are_compacted(spark, store):
    revision = Revision(store, "job")
    for value in range(13):
        revision.add(NUMBERS_TABLE, [1], numbers(spark, (1, value)))
    assert rows_of(revision.read(NUMBERS_TABLE)) == [(1, value) for value in range(13)]
    assert len(list(Path(store.path("numbers/part=1")).iterdir())) == 4
