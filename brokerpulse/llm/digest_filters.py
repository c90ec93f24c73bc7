"""A digest set stored as a table of cuckoo filters, one per shard, each updated independently.

A filter cannot be resized from its fingerprints alone. Operations that add digests therefore also
take the already stored digests, and read them only to rebuild shards that overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from brokerpulse.llm.cuckoo import CuckooFilter, FilterFullError
from brokerpulse.operators.joins import semi_join
from brokerpulse.sources.scratch import materialize

# Updates a filter in place with a shard's rows. Returns the hits if it probes, otherwise None.
FilterUpdate = Callable[[CuckooFilter, pa.Table], pa.Table | None]

FILTER_SCHEMA = "shard int, slots binary"

# Each shard returns its hits plus one null-digest row with its serialized filter (null on overflow).
_RESULT_SCHEMA = f"{FILTER_SCHEMA}, origin bigint, digest binary, inserted boolean"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "slots": pa.binary()}
    | {"origin": pa.int64(), "digest": pa.binary(), "inserted": pa.bool_()}
)


@dataclass(frozen=True)
class DigestFilters:
    """Immutable sharded filters. Operations return new ones, materialized in scratch folders."""

    rows: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> "DigestFilters":
        return cls(
            spark.range(0).selectExpr("int(id) AS shard", "binary('') AS slots"), shards
        )

    def offer(
        self, incoming: DataFrame, stored: DataFrame
    ) -> tuple["DigestFilters", DataFrame]:
        """Insert unseen digests; return the new filters and the rows whose digest had any hit.

        ``incoming`` is pre-aggregated to a ``count`` per ``digest`` and ``origin``, which limits
        shard skew from frequent digests. ``inserted`` flags a row that missed before its duplicates
        hit. A digest whose first probe hits is not inserted, even if the hit is a false positive.
        """
        results = self._changed_with_room(incoming, stored, _offer)
        hits = results.filter("digest IS NOT NULL").select(
            "origin", "digest", "inserted"
        )
        return self._after(results), hits

    def insert(self, digests: DataFrame, stored: DataFrame) -> "DigestFilters":
        """Insert distinct digests that are known to be absent from ``stored``."""
        return self._after(self._changed_with_room(digests, stored, _insert))

    def delete(self, digests: DataFrame) -> "DigestFilters":
        """Delete distinct digests that are known to be in the filters."""
        return self._after(self._changed(self.rows, digests, _load_and_update, _delete))

    def _changed_with_room(
        self, rows: DataFrame, stored: DataFrame, update_fn: FilterUpdate
    ) -> DataFrame:
        results = self._changed(self.rows, rows, _load_and_update, update_fn)
        overflowed = col("slots").isNull() & col("digest").isNull()
        full_shards = results.filter(overflowed)
        if full_shards.isEmpty():
            return results
        stored_keys, rows = (
            semi_join(self._keyed(df), full_shards, ["shard"]) for df in (stored, rows)
        )
        return results.filter(~overflowed).unionByName(
            self._changed(stored_keys, rows, _rebuild_and_update, update_fn)
        )

    def _changed(
        self,
        base: DataFrame,
        rows: DataFrame,
        shard_fn: Callable,
        update_fn: FilterUpdate,
    ) -> DataFrame:
        """Run ``shard_fn`` per shard to build a filter from ``base`` and update it with ``rows``."""

        def process_shard(
            shard_key: tuple, shard_base: pa.Table, shard_rows: pa.Table
        ) -> pa.Table:
            slots, hits = shard_fn(shard_base, shard_rows, update_fn)
            filter_row = pa.Table.from_pylist(
                [{"shard": shard_key[0].as_py(), "slots": slots}], _RESULT_ARROW_SCHEMA
            )
            return (
                filter_row
                if hits is None
                else pa.concat_tables([filter_row, hits], promote_options="default")
            )

        by_shard = base.groupBy("shard").cogroup(self._keyed(rows).groupBy("shard"))
        return materialize(
            by_shard.applyInArrow(process_shard, _RESULT_SCHEMA), "filters"
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        shard = pmod(F.hash("digest"), lit(self.shards))
        return rows.withColumns({"shard": shard, "key": xxhash64("digest")})

    def _after(self, results: DataFrame) -> "DigestFilters":
        return replace(
            self, rows=results.filter("digest IS NULL").select("shard", "slots")
        )


def _load_and_update(
    filters: pa.Table, rows: pa.Table, update_fn: FilterUpdate
) -> tuple:
    """Load the shard's filter, or create one if it has none, and apply the update."""
    slots = filters["slots"].to_pylist()
    cuckoo = CuckooFilter(slots[0]) if slots else CuckooFilter.with_room_for(len(rows))
    try:
        hits = update_fn(cuckoo, rows)
    except FilterFullError:
        return None, None
    return bytes(cuckoo), hits


def _rebuild_and_update(
    stored: pa.Table, rows: pa.Table, update_fn: FilterUpdate
) -> tuple:
    """Rebuild the shard's filter from stored keys and update it, doubling capacity until all fit."""
    capacity = len(stored) + len(rows)
    while True:
        capacity *= 2
        cuckoo = CuckooFilter.with_room_for(capacity)
        try:
            _insert(cuckoo, stored)
            hits = update_fn(cuckoo, rows)
        except FilterFullError:
            continue
        return bytes(cuckoo), hits


def _offer(cuckoo: CuckooFilter, rows: pa.Table) -> pa.Table:
    keys = rows["key"].to_numpy()
    is_hit = cuckoo.offer(keys)
    candidate_duplicates = keys[is_hit | (rows["count"].to_numpy() > 1)]
    flagged = rows.select(["origin", "digest"]).append_column(
        "inserted", pa.array(~is_hit)
    )
    return flagged.filter(np.isin(keys, candidate_duplicates))


def _insert(cuckoo: CuckooFilter, rows: pa.Table) -> None:
    cuckoo.insert(rows["key"].to_numpy())


def _delete(cuckoo: CuckooFilter, rows: pa.Table) -> None:
    cuckoo.delete(rows["key"].to_numpy())
