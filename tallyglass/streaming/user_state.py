"""Per-user streaming state, sharded so that each batch reads only the partitions containing its users."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.joins import broadcast_if_small
from tallyglass.session import materialize
from tallyglass.sources.incremental import VersionedTable, Revision

N_USER_BUCKETS = 8


@dataclass(frozen=True)
class UserState:
    """Per-user values within a ``scope``, such as a date, each merged with its own aggregate function.

    State is partitioned by scope and user hash bucket. The number of buckets is fixed by the first revision.
    """

    name: str
    scope: str
    further_keys: Sequence[str]
    aggregates: Mapping[str, Callable[[Column], Column]]
    n_buckets: int = N_USER_BUCKETS

    def merge(self, revision: Revision, df: DataFrame) -> DataFrame:
        """Merge new rows into the state and return the changed users with their ``before`` and ``after`` values.

        ``before`` is null for new users. Only changed users are written, and only the stored rows of users in
        the batch are shuffled.
        """
        bucket = F.pmod(
            F.xxhash64("user_id"),
            revision.fixed(f"{self.name}_buckets", self.n_buckets),
        )
        updates_df = materialize(
            self._folded(df.withColumn("shard", F.concat_ws("_", self.scope, bucket)))
        )
        table = VersionedTable(
            self.name, updates_df.schema, "shard", order=("user_id",)
        )
        shards, n_updates = updates_df.agg(F.collect_set("shard"), F.count("*")).first()
        keys_df = broadcast_if_small(updates_df.select(*self._keys), n_updates)
        stored_df = revision.read(table, shards).join(keys_df, self._keys, "left_semi")

        is_stored = F.col("is_stored")
        changes_df = materialize(
            stored_df.withColumn("is_stored", F.lit(True))
            .unionByName(updates_df.withColumn("is_stored", F.lit(False)))
            .groupBy(*self._keys)
            .agg(
                F.when(F.bool_or(is_stored), F.struct(*self._merged(is_stored))).alias(
                    "before"
                ),
                F.struct(*self._merged(F.lit(True))).alias("after"),
                F.struct(*self._merged(~is_stored)).alias("added"),
            )
            .filter("before IS DISTINCT FROM after")
        )
        revision.add(
            table, shards, changes_df.select(*self._keys, "added.*"), self._folded
        )
        return changes_df.drop("shard", "added")

    @property
    def _keys(self) -> list[str]:
        return ["shard", self.scope, *self.further_keys, "user_id"]

    def _merged(self, condition: Column) -> list[Column]:
        return [
            aggregate(F.when(condition, F.col(name))).alias(name)
            for name, aggregate in self.aggregates.items()
        ]

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._merged(F.lit(True)))
