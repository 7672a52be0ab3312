"""Read and write flat token files: concatenated token ids with a separator after each document and no index.

To count tokens, files of any size are read in fixed-size blocks, and each block is scanned for
separators independently. A prefix scan over one summary row per block then gives each block the
number of preceding documents and the start offset of its first document.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyglass.llm.tables import explode_range, materialize_parquet
from tallyglass.llm.tokenizing import DocumentEncoder
from tallyglass.llm.words import sanitized_text
from tallyglass.session import get_shuffle_partitions
from tallyglass.tasks import Columns, map_partitions, iter_slices

BLOCK_TOKENS = 8 << 20


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype used to store token ids."""

    separator: int
    dtype: str = "<u2"


def write_token_files(
    docs: DataFrame, encoder: DocumentEncoder, output_dir: str, dtype: str = "<u2"
) -> DataFrame:
    """Write one file per partition to a new directory. Return each row's ``doc_id``, ``file_name`` and ``document``.

    Each file is written to a temporary path and renamed when complete, so readers never see partial output.
    Every row is written in full, regardless of its id or of duplicates. Null or empty text produces only the
    separator. Other columns are ignored, and empty input produces a directory with no documents.
    """
    file_system, path = FileSystem.from_uri(arrow_uri(output_dir))
    file_system.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_name = f"tokens-{TaskContext.get().partitionId():06}.bin"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        n_written = 0
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for batch in iter_slices(batches, "text"):
                ids, _ = encoder.encode(batch["text"])
                if ids.max() > np.iinfo(dtype).max:
                    raise ValueError(f"id {ids.max()} doesn't fit {dtype}")
                file.write(ids.astype(dtype))
                yield batch["doc_id"], [file_name] * len(batch), n_written + np.arange(
                    len(batch)
                )
                n_written += len(batch)
        file_system.move(temp_path, f"{path}/{file_name}")

    texts = docs.select("doc_id", sanitized_text())
    return materialize_parquet(
        map_partitions(
            texts, write_partition, "doc_id long, file_name string, document long"
        )
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the files at ``path``, which both Spark and Arrow must be able to read.

    Columns: ``file``; ``document``, the zero-based index in the file; ``start``, the token offset; ``n_tokens``,
    excluding the separator; and ``is_terminated``, false for tokens after a file's last separator.

    Consecutive separators delimit an empty document, and a document may span any number of blocks. Duplicates are
    counted separately. An empty file or directory yields no rows, and a trailing partial token id is ignored.
    """
    blocks = _list_blocks(
        spark, path, np.dtype(token_format.dtype).itemsize, block_tokens
    )
    schema = "file string, block_start long, file_tokens long, n_ends long, last_end long, ends array<long>"
    scanned = materialize_parquet(
        map_partitions(
            blocks,
            lambda batches: _find_document_ends(batches, token_format, block_tokens),
            schema,
        )
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "file",
        "block_start",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )

    def build_document_struct(end, index):
        start = F.coalesce(F.get("ends", index - 1), F.col("end_before")) + 1
        return F.struct(
            (F.col("n_before") + index).alias("document"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("is_terminated"),
        )

    return scanned.join(block_offsets, ["file", "block_start"]).select(
        "file", F.inline(F.transform("ends", build_document_struct))
    )


def arrow_uri(path: str) -> str:
    """Convert a Spark path to an Arrow URI, translating the S3 and Azure connector schemes."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return re.sub(r"^wasb(s?://[^/]+)\.blob\.", r"abfs\1.dfs.", path)


def _list_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per file block, reading only file metadata."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.expr(f"length div {id_bytes}").alias("file_tokens"),
        )
        .filter(F.col("file_tokens") > 0)
        .withColumn("block", explode_range(F.ceil(F.col("file_tokens") / block_tokens)))
        .repartition(get_shuffle_partitions(spark), "file", "block")
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], token_format: TokenFormat, block_tokens: int
) -> Iterator[Columns]:
    """Yield the document end offsets in each block, skipping blocks that have none."""
    id_bytes = np.dtype(token_format.dtype).itemsize
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["block"] * block_tokens
        file_tokens = block["file_tokens"]
        n_tokens = min(block_tokens, file_tokens - start)
        file_system, path = FileSystem.from_uri(arrow_uri(block["file"]))
        with file_system.open_input_file(path) as file:
            ids = np.frombuffer(
                file.read_at(n_tokens * id_bytes, start * id_bytes), token_format.dtype
            )
        ends = start + np.flatnonzero(ids == token_format.separator)
        if start + n_tokens == file_tokens and ids[-1] != token_format.separator:
            ends = np.append(ends, file_tokens)
        if len(ends):
            yield [block["file"]], [start], [file_tokens], [len(ends)], ends[-1:], [
                ends
            ]
