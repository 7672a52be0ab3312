"""Batch n-grams into a few large rows before shuffling them to their shards.

A message is a row with a destination ``shard`` and payload arrays. Text slices have a fixed size while the shard
count grows with the corpus, so a slice's messages would shrink until per-row overhead exceeded the payload. Each
task therefore buffers messages and concatenates them by shard, flushing when they are large enough or the buffer
is full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.arrays import from_list_array, group_by, to_list_array
from tallyglass.tasks import Columns, map_partitions, iter_slices

TARGET_MESSAGE_BYTES = 1 << 10
MOST_HELD_BYTES = 96 << 20


def map_shard_messages(
    texts: DataFrame,
    build_messages: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    n_shards: int,
) -> DataFrame:
    """Apply ``build_messages`` to each slice of ``texts``, concatenating buffered messages for the same shard.

    Consumers must not rely on message boundaries or distinguish null arrays from empty ones.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    flush_bytes = min(n_shards * TARGET_MESSAGE_BYTES, MOST_HELD_BYTES)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for columns in chain.from_iterable(
            map(build_messages, iter_slices(batches, "text"))
        ):
            buffer.append(pa.record_batch(list(columns), schema=arrow_schema))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= flush_bytes:
                yield _concat_messages(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _concat_messages(buffer)

    return map_partitions(texts, process_partition, schema)


def _concat_messages(batches: list[pa.RecordBatch]) -> Columns:
    if len(batches) == 1:
        return batches[0].columns
    shard_ids, *payload_columns = pa.Table.from_batches(batches).columns
    shards, sort_indices, group_offsets = group_by(shard_ids.to_numpy())
    sorted_columns = (
        from_list_array(column.take(sort_indices)) for column in payload_columns
    )
    return shards, *(
        to_list_array(values, offsets[group_offsets])
        for values, offsets in sorted_columns
    )
