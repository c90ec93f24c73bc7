"""Exactly-once ingestion of a stream into stored tables.

Each micro-batch recomputes and writes only the keys it contains. The resulting small files are
compacted every few batches.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.scratch import staging
from brokerpulse.sources.tables import CommitMarkers, StoredTable, TableSpec

BatchLoader = Callable[[StoredTable, DataFrame, CommitMarkers], DataFrame | None]

_STREAM_MARKER = "stream"
_LAST_BATCH_MARKER = "last batch taken"


@dataclass(frozen=True)
class Feed:
    """A stream and the ordered loaders that write each micro-batch to the target tables.

    Each loader must commit exactly once, with the markers it is given. The markers record the batch
    id, so a batch replayed after a restart skips the tables that already committed it. The
    checkpoint is stored in the first table's directory.

    A loader may return its remaining rows, which later loaders receive instead of rereading the
    batch. If a replay skips that loader, however, they receive the full batch.
    """

    stream: DataFrame
    loads: Sequence[tuple[TableSpec, BatchLoader]]

    def start(self, output: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if unset, process available data and stop."""
        tables = [
            StoredTable(self.stream.sparkSession, output, spec)
            for spec, _ in self.loads
        ]
        checkpoint = tables[0].location / "checkpoint"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.trigger(**trigger)
            .option("checkpointLocation", str(checkpoint))
            .foreachBatch(partial(self._take, tables, checkpoint))
            .start()
        )

    def run(self, output: str) -> DataFrame:
        """Process all available data and return the contents of the last target table."""
        self.start(output).awaitTermination()
        last_spec, _ = self.loads[-1]
        return StoredTable(self.stream.sparkSession, output, last_spec).read()

    @staging()
    def _take(
        self,
        tables: Sequence[StoredTable],
        checkpoint: SharedPath,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        # Batch ids reset with a new checkpoint, so they are only comparable within one stream id.
        stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
        df = batch_df
        for table, (_, loader) in zip(tables, self.loads, strict=True):
            if table.marks.get(_STREAM_MARKER, stream_id) != stream_id:
                raise RuntimeError(
                    f"{table.location} was filled from another checkpoint"
                )
            if table.marks.get(_LAST_BATCH_MARKER, -1) < batch_id:
                remaining_df = loader(
                    table, df, {_STREAM_MARKER: stream_id, _LAST_BATCH_MARKER: batch_id}
                )
                df = df if remaining_df is None else remaining_df
                table.compact()


def make_upsert_loader(aggregate: Callable[[DataFrame], DataFrame]) -> BatchLoader:
    """Build a loader that aggregates new rows with matching stored rows and upserts the result."""

    def load(table: StoredTable, batch_df: DataFrame, markers: CommitMarkers) -> None:
        table.upsert(
            aggregate(read_matching_rows(table, batch_df).unionByName(batch_df)),
            marks=markers,
        )

    return load


def read_matching_rows(table: StoredTable, df: DataFrame) -> DataFrame:
    """Return the stored rows whose key appears in ``df``."""
    partitions = table.partitions_of(df) if table.version else []
    return table.read(partitions, df.select(*table.spec.key))
