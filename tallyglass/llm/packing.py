"""Pack document chunks into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver, where ``packing_plan`` computes a plan. The plan's
slots and the chunks are both numbered within each length, then matched with a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm.packing_plan import PackingPlan, plan_packing
from tallyglass.llm.tables import materialize_parquet
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.operators.ranking import with_shuffled_position
from tallyglass.session import create_local_df

_SLOT_SCHEMA = "size long, first_place long, n_places long, first_sequence long, copies long, first_offset long"


def pack(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Each sequence is contiguous from offset 0.

    Chunks of equal length are assigned to slots based on the seed and the row values. Duplicate rows
    each get a slot. Rows with a null or zero length are dropped, other columns may be null,
    and a length above ``capacity`` raises an error. The added columns replace any with the same names, and
    empty input gives empty output.
    """
    chunks = chunks.drop("sequence_id", "offset").filter(F.col("length") > 0)
    sized_chunks = materialize_parquet(
        chunks.select(
            F.col("length").cast("long").alias("size"), F.struct("*").alias("piece")
        ).withColumn("identity", F.xxhash64(F.col("piece").cast("string")))
    )
    plan = plan_packing(
        dict(
            sized_chunks.groupBy(F.least("size", F.lit(capacity + 1))).count().collect()
        ),
        capacity,
    )
    slots = list(_iter_slots(plan))
    slot_index = F.col("position") - F.col("first_place")
    return (
        with_shuffled_position(sized_chunks, ["size"], "identity", seed)
        .join(
            broadcast_if_small(
                create_local_df(chunks.sparkSession, slots, _SLOT_SCHEMA), len(slots)
            ),
            "size",
        )
        .filter((slot_index >= 0) & (slot_index < F.col("n_places")))
        .select(
            "piece.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("copies"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_index % F.col("copies") * F.col("size")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the start ``offsets`` of its chunks.

    ``packed`` comes from ``pack``, so sequences fit the capacity and duplicate chunks have separate slots. A chunk
    with null ids makes its sequence's ids null. Other columns are ignored, and empty input gives empty output.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row for each length in each pattern."""
    next_slot, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.sequences.items()):
        offset = 0
        for length, copies in pattern:
            yield length, next_slot[
                length
            ], n_sequences * copies, first_sequence, copies, offset
            next_slot[length] += n_sequences * copies
            offset += length * copies
        first_sequence += n_sequences
