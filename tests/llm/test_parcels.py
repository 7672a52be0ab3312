import numpy as np
import pytest

from tallyglass.llm import language_model, parcels, shingle_sets
from tests.comparing import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Synthetic texts, each of which overlaps the next.
TEXTS = [
    *(
        " ".join(f"w{n}" for n in range(start, start + 30))
        for start in range(0, 400, 10)
    ),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(autouse=True)
def slices_of_two_rows(spark):
    original_batch_size = spark.conf.get(BATCH_SIZE_CONFIG_KEY)
    spark.conf.set(BATCH_SIZE_CONFIG_KEY, "2")
    yield
    spark.conf.set(BATCH_SIZE_CONFIG_KEY, original_batch_size)


def collect_emitted_ids(spark, n_rows):
    def emit_ids(batch):
        ids = batch["doc_id"].to_numpy()
        yield ids % 5, ids[:, None].tolist(), [None] * len(ids)

    docs = spark.range(n_rows, numPartitions=1).selectExpr("id AS doc_id", "'' AS text")
    return parcels.map_shard_messages(
        docs, emit_ids, "shard long, ids array<long>, unused array<int>", 1000
    ).collect()


def test_task_emits_one_message_per_shard_regardless_of_batch_count(spark):
    assert collect_emitted_ids(spark, 100) == [
        (shard, list(range(shard, 100, 5)), []) for shard in range(5)
    ]
    assert collect_emitted_ids(spark, 0) == []


def test_task_flushes_full_buffer_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MOST_HELD_BYTES", 600)
    messages = collect_emitted_ids(spark, 100)
    assert 5 < len(messages) <= 25
    assert all(n % 5 == row.shard for row in messages for n in row.ids)
    assert sorted(np.concatenate([row.ids for row in messages])) == list(range(100))


def test_shingle_sets_and_vocabulary_are_independent_of_shard_count(spark, monkeypatch):
    docs = make_docs_df(spark, enumerate(TEXTS))
    results = []
    for n_shards in (1, 100_000):
        for module in (shingle_sets, language_model):
            monkeypatch.setattr(module, "shard_count", lambda _, count=n_shards: count)
        vocabulary = language_model.BloomLanguageModel.fit(docs).vocabulary()
        results.append(
            (rows_of(shingle_sets.shingle_sets(docs, 4)), rows_of(vocabulary))
        )
    assert results[0] == results[1] and len(results[0][0]) == len(TEXTS)
