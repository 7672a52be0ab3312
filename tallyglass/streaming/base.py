"""Base class for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyglass.sources.schemas import FEED
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that reads warehouse logs and keeps its checkpoint and output tables in one store.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID.
    ``write_batch`` must be idempotent so that a replay leaves completed writes unchanged.
    """

    name: str
    log_names: tuple[str, ...] = (FEED,)
    # Optional log columns that this job requires.
    needs: tuple[str, ...] = ()

    def __init__(
        self, warehouse: Warehouse, store: Store, files_per_batch: int | None = None
    ):
        self.store = store
        warehouse = warehouse.needing(*self.needs)
        self.logs = {
            name: warehouse.stream(name, files_per_batch) for name in self.log_names
        }

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a Spark trigger such as ``processingTime="1 minute"``."""
        return (
            self.rows()
            .writeStream.option(
                "checkpointLocation", self.store.path(f"{self.name}_checkpoint")
            )
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def process_available(self) -> None:
        """Process all currently available files, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all currently available files and return the result."""
        self.process_available()
        return self.result()

    def run_to_end(self) -> DataFrame:
        """Like ``catch_up``, but finalize the result. Use only for logs that will receive no more data."""
        self.process_available()
        return self.finish()

    def finish(self) -> DataFrame:
        """Return the final result, assuming no more rows will arrive."""
        return self.result()
