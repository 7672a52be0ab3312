"""Queries that run each operator on a full table from a dataset directory, with production settings."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.llm.embedding_dedup import GridOrderJoin
from tallyglass.llm.jaccard_join import JaccardJoin
from tallyglass.llm.language_model import BloomLanguageModel
from tallyglass.llm.line_dedup import delete_repeated_runs
from tallyglass.llm.neighbours import VectorIndex
from tallyglass.llm.packing import pack
from tallyglass.llm.quality_classifier import CompressionClassifier
from tallyglass.llm.quality_rules import BASE_RULES, apply_rules
from tallyglass.llm.sentence_pieces import PieceModel
from tallyglass.llm.tables import materialize_parquet
from tallyglass.llm.tokenizing import DocumentEncoder, split_into_pieces
from tallyglass.llm.toxicity import ToxicityTagger
from tallyglass.llm.unigram_baseline import scores_with_baseline
from tallyglass.llm.whitening import FixedPoint, Whitening, identity_error

SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
WHITENED_COMPONENTS = 8
EMBEDDING_GRID = FixedPoint(scale=1024, zero_point=100_000)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, sf_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's packed position, with a checksum instead of its token ids."""
    return pack(token_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, each with a checksum of its ids."""
    encoder = DocumentEncoder(
        tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    return split_into_pieces(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, with a fifth of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    tagger = ToxicityTagger.fit(docs, _training_labels(spark, sf_dir, "toxic"))
    return tagger.score(docs).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "toxic_words", "spans"
    )


def piece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model = PieceModel.read(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    encoded = model.encode(read_table(spark, sf_dir, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus and the unigram baseline.

    Rows are aggregated by id. Rows with a null id count as one document and are never held out.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold_id(7).eqNullSafe(2)
    model = BloomLanguageModel.fit(docs.filter(~held_out))
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    ]
    return (
        scores_with_baseline(docs, model)
        .groupBy("doc_id")
        .agg(*agg_exprs)
        .withColumns(
            {"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")}
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate document text by removing runs of 3 lines or 50 words that occurred earlier."""
    return delete_repeated_runs(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", F.size("deleted_lines").cast("long").alias("n_deleted_lines")
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> CompressionClassifier:
    """Train a quality classifier on the dataset's documents and labels, with a fifth of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    return CompressionClassifier.fit(docs, _training_labels(spark, sf_dir, "quality"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good quality."""
    scored = quality_classifier(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD), "saving")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts, whether it passes the standard rules, and the rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    return apply_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    return JaccardJoin(width=4, threshold=Fraction("0.85")).components(
        read_table(spark, sf_dir, "documents")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid embedding's leading whitened components, along with the overall whitening error.

    ``whitened`` is null for a zero-variance component. ``deviation`` overflows 64 bits at a few million
    vectors and is then null; ``wide_deviation`` holds the same value with 38-digit precision.
    """
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = Whitening.fit(vectors, EMBEDDING_GRID)
    whitened = materialize_parquet(
        model.transform(vectors, WHITENED_COMPONENTS)
        .drop("embedding")
        .dropna(subset="whitened")
    )
    error = identity_error(whitened, min(WHITENED_COMPONENTS, model.rank))
    variance_ratios = F.posexplode(
        F.lit(model.explained[:WHITENED_COMPONENTS].tolist())
    ).alias("number", "explained")
    return whitened.select("*", variance_ratios).select(
        "vec_id",
        (F.col("number") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.get("whitened", "number").alias("whitened"),
        "explained",
        F.lit(error).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count (cosine >= 0.9), connected component, and whether it is the first in it."""
    return GridOrderJoin(threshold=0.9).components(
        read_table(spark, sf_dir, "embeddings")
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .filter(_fold_id(5) != 0)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
