"""Build training sequences from raw documents: two quality filters, two deduplication stages, then packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a Spark session, the previous stage's full output, and the input table directory. All
stages but the last preserve their input columns. They read only ``doc_id`` and ``text`` and pass the other
columns through unchanged, regardless of name or null values. Text is never truncated, and every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyglass.llm.jaccard_join import JaccardJoin
from tallyglass.llm.line_dedup import delete_repeated_runs
from tallyglass.llm.packing import assemble_sequences, pack
from tallyglass.llm.quality_rules import MIN_WORDS, apply_rules
from tallyglass.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    packing_layout,
    quality_classifier,
    read_table,
    token_pieces,
)
from tallyglass.llm.tables import materialize_parquet
from tallyglass.llm.words import WORD_PATTERN
from tallyglass.session import build_session


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored below 0.3 by a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored independently, so duplicates get the same result. Null and empty texts score like
    typical good text and are left for the quality rules to filter out.
    """
    scored = quality_classifier(spark, sf_dir).score(_with_input_row(docs))
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicates get the same result."""
    return apply_rules(_with_input_row(docs)).filter("kept").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, update ``n_chars``, and drop trimmed documents below ``MIN_WORDS``.

    Null and empty texts pass through unchanged. Duplicate rows count as one document and are trimmed identically.
    """
    has_deleted_lines = F.size("deleted_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(has_deleted_lines, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    # Clear the struct's copy of the text to avoid shuffling it.
    row_without_text = F.col("row").withField("text", F.lit(""))
    deduplicated = delete_repeated_runs(
        _with_input_row(docs).withColumn("row", row_without_text)
    )
    is_long_enough = F.regexp_count("text", F.lit(WORD_PATTERN)) >= MIN_WORDS
    return (
        deduplicated.filter(~has_deleted_lines | is_long_enough)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents match if their 5-word shingles have a Jaccard similarity of at least 0.8. Among rows with the
    same ID, the one whose text sorts first is kept. Rows with a null ID or no words never match and are kept.
    """
    components = JaccardJoin().components(docs)
    representatives = components.filter(F.col("doc_id") == F.col("component_id"))
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        _with_input_row(docs)
        .join(representatives, "doc_id", "left_semi")
        .withColumn("turn", row_num)
        .filter("turn = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. A null or empty text yields one EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_first_of_near_copies),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    return _run_stages(STAGES, spark, sf_dir)


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write three new tables: the final ``documents``, their chunk ``layout``, and the token ID ``sequences``."""
    docs = _run_stages(STAGES[:-1], spark, sf_dir)
    packed = materialize_parquet(pack(token_pieces(docs), SEQUENCE_TOKENS))
    docs.write.parquet(f"{output_dir}/documents")
    packed.drop("ids").write.parquet(f"{output_dir}/layout")
    assemble_sequences(packed).write.parquet(f"{output_dir}/sequences")


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def _with_input_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct so operator columns can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    write_training_data(build_session(), *sys.argv[1:])
