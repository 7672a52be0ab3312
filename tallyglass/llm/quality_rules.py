"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

Every metric is computed within a single row, so there is no shuffle and no Python on the executors.
The rule types follow Rae et al. (2021), with thresholds that suit several languages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.llm.expressions import let, total
from tallyglass.llm.words import WORD_PATTERN, sanitized_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for on was with as be by this at are from have".split(),
    *"der die und den von zu das mit für sich des ist auf im nicht dem ein eine als".split(),
    *"de la le et les en un du que une est pour qui dans au sur par pas avec".split(),
    *"el y los se del las por una con no para su es al".split(),
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Maps each ratio to its (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of ``COUNTS`` or ``RATIOS``. A ratio with a zero denominator passes."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {[*COUNTS, *RATIOS]}"
            )

    def is_broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return ~value.between(float(self.at_least), float(self.at_most))


MIN_WORDS = 50
BASE_RULES = (
    Rule("n_words", at_least=MIN_WORDS),
    Rule("repeat_word_share", at_most=0.5),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", at_least=2.5, at_most=14),
    Rule("symbols_per_word", at_most=0.2),
    Rule("stop_word_share", at_least=0.02),
    Rule("capital_share", at_most=0.4),
    Rule("dup_line_share", at_most=0.5),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` columns, ``failed_rules`` (the out-of-bounds metrics, in rule order) and ``kept``.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and other
    columns may be null. All counts are 0 for a null or empty text. The added columns replace existing ones
    with the same names, and empty input gives empty output.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(rule.is_broken(counts), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        count_cols = [counts[name].cast("long").alias(name) for name in COUNTS]
        return F.struct(
            *count_cols,
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    result = let(
        let(_parts(sanitized_text()), lambda parts: _compute_counts(parts, stop_words)),
        evaluate_rules,
    )
    # Expand the struct with a generator so a downstream filter on ``kept`` doesn't recompute the metrics.
    return docs.drop(*COUNTS, "failed_rules", "kept").select(
        "*", F.inline(F.array(result))
    )


def _parts(text: Column) -> Column:
    return let(
        text,
        lambda text: F.struct(
            text.alias("text"),
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
        ),
    )


def _compute_counts(parts: Column, stop_words: Sequence[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda word: word.isin(stop_word_variants))).alias(
            "n_stop_words"
        ),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(lines).alias("n_lines"),
        F.size(
            F.filter(
                lines,
                lambda line: F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• "),
            )
        ).alias("n_bullet_lines"),
        F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ).alias("n_ellipsis_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting makes duplicate n-grams adjacent. Integers sort much faster than strings, so n-grams are first sorted
    by a packed key (hash in the high bits, position in the low), and only those with equal hashes by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def hash_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def phrase_key(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, idx: Column) -> Column:
            return F.least(start - F.get(starts, idx - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    n_ngrams = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    candidates = _filter_duplicate_prefixes(
        F.transform(F.slice(words, 1, n_ngrams), hash_key),
        lambda key: F.shiftright(key, 32),
    )
    starts = F.transform(candidates, lambda key: key.bitwiseAND(2**32 - 1).cast("int"))
    duplicates = _filter_duplicate_prefixes(
        F.transform(starts, phrase_key), lambda key: key["phrase"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered)


def _filter_duplicate_prefixes(
    values: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the values that share their sort prefix, given by ``prefix_fn``, with another value."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(x: Column, idx: Column) -> Column:
            return prefix_fn(x).isin(
                prefix_fn(F.get(sorted_values, idx - 1)),
                prefix_fn(F.get(sorted_values, idx + 1)),
            )

        return F.filter(sorted_values, has_duplicate)

    return let(F.sort_array(values), keep_duplicates)
