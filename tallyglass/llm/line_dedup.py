"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

1. Hash each line and take the minimum hash of every window of lines as a fingerprint. The window size
   is the minimum run length to delete, so two copies of such a run always share a fingerprint.
2. Join positions on their fingerprints, keeping only fingerprints that occur more than once.
3. Extend each match in both directions, line by line, up to the window size. Longer runs have additional
   fingerprints, whose extents overlap.
4. Among extents with identical content, keep the first occurrence and delete the rest.

Occurrences are compared with the first occurrence rather than pairwise, so a line found in a third of
the corpus costs no more than any other. Only built-in functions are used, and texts are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.llm.expressions import indices, let, total
from tallyglass.llm.tables import with_group_aggregates
from tallyglass.llm.words import WORD_PATTERN, sanitized_text
from tallyglass.session import materialize
from tallyglass.tasks import temp_column_name


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a repeated run to delete. Reaching either the line count or the word count is enough."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("a run has at least one line and one word")

    def is_reached_by(self, run: Column) -> Column:
        return (F.size(run) >= self.lines) | (total(run["n_words"]) >= self.words)


def delete_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove from ``text`` every run of lines that meets ``threshold`` and also starts earlier in the corpus.

    Adds ``deleted_lines``, the zero-based numbers of the removed lines, replacing any column of that name.
    All rows and their other columns are preserved, even if the text ends up empty.

    Lines are split on ``\\n`` and must match exactly. Lines with no words neither count towards nor break a
    run, and are removed with the enclosing run. Occurrences are ordered by ``doc_id`` (nulls first), then by
    line; different texts with the same id are ordered by hash. Rows with the same id and text are treated as
    one document and get the same result. Null and empty texts are unchanged, texts of any length are
    searched in full, and empty input gives empty output.
    """
    key_col = temp_column_name()
    deleted_col = temp_column_name()
    deletions = (
        find_repeated_runs(docs, threshold)
        .select(
            F.col("document").alias(key_col),
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy(key_col)
        .agg(F.sort_array(F.collect_set("line")).alias(deleted_col))
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined = docs.withColumn(key_col, _document_key()).join(
        deletions.hint("shuffle_hash"), key_col, "left"
    )
    updated_columns = {
        "text": F.when(F.col(deleted_col).isNull(), F.col("text")).otherwise(
            _remove_lines(F.col(deleted_col))
        ),
        "deleted_lines": F.coalesce(deleted_col, F.array().cast("array<int>")),
    }
    return joined.withColumns(updated_columns).drop(key_col, deleted_col)


def find_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return overlapping extents covering every copy after the first: document, first_line, last_line and origin."""
    hashed = materialize(
        docs.select(_document_key().alias("document"), _hashed_lines().alias("lines"))
    )
    fingerprints = hashed.select(
        "document", F.inline(_window_minima(F.col("lines"), threshold))
    )
    matches = (
        with_group_aggregates(
            fingerprints,
            ["fingerprint"],
            F.count("*").alias("n"),
            having=F.col("n") > 1,
        )
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
    )
    extents = materialize(
        hashed.join(matches, "document").select(
            "document",
            F.inline(_candidate_extents(F.col("lines"), F.col("positions"), threshold)),
        )
    )
    location = F.struct("document", "first_line")
    return (
        with_group_aggregates(
            extents,
            ["content"],
            F.min(location).alias("origin"),
            F.count("*").alias("n"),
            having=F.col("n") > 1,
        )
        .filter(location > F.col("origin"))
        .select("document", "first_line", "last_line", "origin")
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _hashed_lines() -> Column:
    """Return the line number, hash and word count of each line with at least one word."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.regexp_count(line, F.lit(WORD_PATTERN))
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            n_words.alias("n_words"),
        )

    return F.filter(
        F.transform(F.split(sanitized_text(), "\n"), to_line_struct),
        lambda line: line["n_words"] > 0,
    )


def _window_minima(lines: Column, threshold: RunThreshold) -> Column:
    """Return the leftmost minimum hash and its position in the shortest qualifying run starting at each line."""

    def find_min_position(start: Column) -> Column:
        runs = [
            F.slice(lines, start + 1, length)
            for length in range(1, threshold.lines + 1)
        ]
        window = F.coalesce(
            *(F.when(threshold.is_reached_by(run), run["hash"]) for run in runs)
        )
        return let(
            window,
            lambda hashes: start
            + F.array_position(hashes, F.array_min(hashes)).cast("int")
            - 1,
        )

    positions = F.array_distinct(
        F.array_compact(F.transform(indices(lines), find_min_position))
    )
    return F.transform(
        positions,
        lambda pos: F.struct(
            lines[pos]["hash"].alias("fingerprint"), pos.alias("position")
        ),
    )


def _candidate_extents(
    lines: Column, positions: Column, threshold: RunThreshold
) -> Column:
    """Return every run, up to the window size, that meets ``threshold`` and contains one of ``positions``."""

    def get_runs_of_length(length: int) -> Column:
        candidate_starts = F.flatten(
            F.transform(positions, lambda pos: F.sequence(pos - (length - 1), pos))
        )
        starts = F.filter(
            F.array_distinct(candidate_starts),
            lambda start: start.between(0, F.size(lines) - length),
        )
        return F.transform(starts, lambda start: F.slice(lines, start + 1, length))

    def to_extent_struct(run: Column) -> Column:
        return F.struct(
            run["hash"].alias("content"),
            run[0]["number"].alias("first_line"),
            F.element_at(run, -1)["number"].alias("last_line"),
        )

    # Always include two-line extents: single-line ones don't overlap, so blank lines between them would remain.
    runs = F.concat(*map(get_runs_of_length, range(1, max(threshold.lines, 2) + 1)))
    return F.transform(
        F.filter(runs, lambda run: threshold.is_reached_by(run)), to_extent_struct
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(lines), line_numbers)
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(sanitized_text(), "\n"), join_remaining_lines)
