"""Outbox table of messages queued for delivery by a chat or email client."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.sources.store import Store

_COLUMNS = "topic string, bucket_time timestamp, subject array<string>, recipient string, message string"


def enqueue_messages(
    store: Store,
    topic: str,
    messages: DataFrame,
    subject_cols: Sequence[str] = (),
    recipient: str | None = None,
    dates: Sequence[date] | None = None,
) -> None:
    """Enqueue each ``message`` idempotently, keyed by topic, ``bucket_time`` and ``subject_cols``.

    Messages without a ``recipient`` are addressed to the topic's subscribers. Passing all the
    ``dates`` of the messages avoids an extra scan.
    """
    subject = F.array(*subject_cols).cast("array<string>").alias("subject")
    outbox_df = messages.select(
        "bucket_time",
        subject,
        F.lit(recipient).cast("string").alias("recipient"),
        "message",
    )
    store.append_new(
        f"outbox/topic={topic}", outbox_df, ["bucket_time", "subject"], dates
    )


def read_outbox(store: Store) -> DataFrame:
    return store.committed().read("outbox", _COLUMNS)
