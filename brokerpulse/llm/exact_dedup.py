"""Exact deduplication using a persistent index that supports inserts and deletes.

Cuckoo filters track the SHA-256 digests of the live texts. A filter miss means the text is new and
needs no further checks. A hit may be a false positive, so it is verified by comparing content.

Content is written once, to the bucket of the task that read it, and is identified by an address.
For verification, each bucket receives a bitmap of the addresses to fetch. Only the texts of filter
hits are therefore shuffled, and they are deduplicated within each bucket first.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    unhex,
)

from brokerpulse.llm.corpus import ROW_BITS, get_shuffle_partitions
from brokerpulse.llm.digest_filters import FILTER_SCHEMA, DigestFilters
from brokerpulse.operators.joins import (
    join_null_safe,
    join_lookup_salted,
    union_all,
    semi_join,
    anti_join,
)
from brokerpulse.operators.key_filters import (
    build_bitmaps,
    has_bits,
    filter_by_keys,
    single_bit,
)
from brokerpulse.sources.buckets import (
    BUCKET_SLOT_COLUMN,
    estimate_bucket_count,
    bucketed_copy,
    read_buckets,
)
from brokerpulse.sources.paths import SharedPath
from brokerpulse.sources.scratch import materialize, create_scratch_folder, staging

# These characters are ignored when comparing texts.
WHITE_SPACE = " \t\n\v\f\r"
KEYS_PER_SHARD = 1 << 19

_SHARDS_PER_TASK = 4
_ENTRY_SCHEMA = "address bigint, doc_id bigint, n_chars bigint, digest binary"
_CONTENT_SCHEMA = f"{_ENTRY_SCHEMA}, content string, {BUCKET_SLOT_COLUMN} bigint"
# ``text_id`` is the address of the first stored copy of the member's content.
_MEMBER_SCHEMA = f"{_ENTRY_SCHEMA}, text_id bigint"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Index ``documents`` in a scratch folder and return the resulting ``DedupIndex.groups``."""
    spark = documents.sparkSession
    index = DedupIndex(spark, create_scratch_folder(spark, "index"))
    index.insert(documents)
    return index.groups()


def digest_of(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class _Manifest:
    """The step folders in one index version. ``content`` maps each step to its bucket count."""

    number: int = 0
    live_rows: int = 0
    next_slot: int = 0
    shards: int = 0
    filters: Sequence[str] = ()
    members: Sequence[str] = ()
    content: dict[str, int] = field(default_factory=dict)


class DedupIndex:
    """A deduplication index stored in ``folder``, which need not exist yet.

    Commits are atomic: each writes new data files and then a small version file. If two writers
    conflict, the later one raises ``FileExistsError``. Files are never deleted, so the text of a
    deleted document stays on disk until the index is rebuilt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys_per_shard: int = KEYS_PER_SHARD
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._keys_per_shard = keys_per_shard
        self._version, self._versions = _Manifest(), self._folder / "versions"
        if names := self._versions.children():
            self._version = _Manifest(
                **json.loads((self._versions / names[-1]).read_text())
            )

    @property
    def filters(self) -> DigestFilters:
        """The current cuckoo filters, with one fingerprint per distinct live digest."""
        rows = self._read("filters", self._version.filters, FILTER_SCHEMA)
        return DigestFilters(rows, self._version.shards)

    @staging()
    def insert(self, documents: DataFrame) -> None:
        """Append each row's ``doc_id`` and full ``text``, even if the id is already in the index.

        Null text is treated as empty. Other columns are ignored, and empty input is a no-op.
        """
        version = self._version
        step = self._folder.new_folder("step")
        n_buckets = estimate_bucket_count([documents])
        first_address = version.next_slot << ROW_BITS
        content = bucketed_copy(
            _assign_addresses(documents, first_address), f"{step}/content", n_buckets
        )
        n_rows, last_slot = content.agg(count("*"), F.max(BUCKET_SLOT_COLUMN)).first()
        if not n_rows:
            return
        existing = self._members()
        entries = content.drop("content").withColumnRenamed(
            BUCKET_SLOT_COLUMN, "origin"
        )
        digest_counts = entries.groupBy("origin", "digest").count()
        filters = self._filters_for(version.live_rows + n_rows)
        filters, hits = filters.offer(digest_counts, _distinct_digests(existing))

        entries = materialize(
            entries.join(hits, ["origin", "digest"], "left"), "entries"
        )
        candidates = entries.filter("inserted IS NOT NULL")
        misses = entries.filter("inserted IS NULL")
        existing_matches = (
            filter_by_keys(existing, hits, "digest") if version.members else existing
        )
        addresses = union_all(
            candidates, existing_matches.selectExpr("text_id AS address")
        )
        texts = _fetch_content([*self._content(), content], addresses)
        digest_stats = _compare(texts)
        verified = _with_text_ids(candidates, hits, digest_stats, texts)
        members = union_all(misses.withColumn("text_id", col("address")), verified)
        members.select(*existing.columns).write.parquet(f"{step}/members")

        new_digests = digest_stats.filter(col("text_id") >= first_address)
        false_positives = anti_join(
            new_digests, hits.filter("inserted"), ["digest"]
        ).select("digest")
        stored_digests = anti_join(
            _distinct_digests(union_all(existing, entries)), false_positives, ["digest"]
        )
        self._commit(
            step,
            filters.insert(false_positives, stored_digests),
            live_rows=version.live_rows + n_rows,
            next_slot=last_slot + 1,
            members=[*version.members, step.name],
            content=version.content | {step.name: n_buckets},
        )

    @staging()
    def delete(self, documents: DataFrame) -> None:
        """Delete all live rows with a matching ``doc_id`` (null-safe). Unknown ids are ignored.

        A digest is removed from its filter once no live row references it.
        """
        step = self._folder.new_folder("step")
        existing = self._members()
        ids = documents.select("doc_id").distinct()
        join_null_safe(existing, ids, ["doc_id"], "left_anti").write.parquet(
            f"{step}/members"
        )
        remaining = self._read("members", [step.name], _MEMBER_SCHEMA)
        affected_digests = _distinct_digests(
            join_null_safe(existing, ids, ["doc_id"], "left_semi")
        )
        filters = self.filters.delete(
            anti_join(affected_digests, remaining, ["digest"])
        )
        self._commit(step, filters, live_rows=remaining.count(), members=[step.name])

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per live row.

        Each duplicate group keeps the row whose original text has the most code points, breaking
        ties by smallest id, nulls last. Identical rows all count towards the group size, but only
        one is ``kept``. ``digest`` is binary. An empty index returns no rows.
        """
        sort_key = (
            "struct(-n_chars AS shortness, doc_id IS NULL AS nameless, doc_id, address)"
        )
        groups = self._members().groupBy("text_id")
        stats = groups.agg(
            count("*").alias("group_size"), expr(f"min({sort_key}) AS keeper")
        )
        duplicate_groups = materialize(stats.filter("group_size > 1"), "copies")
        return join_lookup_salted(
            self._members(), duplicate_groups, "text_id"
        ).selectExpr(
            "doc_id",
            "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "ifnull(group_size, 1) AS group_size",
            "keeper IS NULL OR keeper.address = address AS kept",
            "digest",
        )

    def _filters_for(self, rows: int) -> DigestFilters:
        """Return the filters, resharded from the stored keys if a shard would outgrow one task."""
        if rows <= self._version.shards * self._keys_per_shard:
            return self.filters
        digests = _distinct_digests(self._members())
        n_shards = max(
            2 * rows // self._keys_per_shard,
            _SHARDS_PER_TASK * get_shuffle_partitions(digests),
        )
        filters = DigestFilters.empty(self._spark, n_shards)
        return (
            filters.insert(digests, digests.limit(0))
            if self._version.members
            else filters
        )

    def _members(self) -> DataFrame:
        return self._read("members", self._version.members, _MEMBER_SCHEMA)

    def _content(self) -> list[DataFrame]:
        return [
            read_buckets(
                self._spark,
                f"{self._folder}/{step}/content",
                _CONTENT_SCHEMA,
                n_buckets,
            )
            for step, n_buckets in self._version.content.items()
        ]

    def _read(self, part: str, steps: Sequence[str], schema: str) -> DataFrame:
        folders = [f"{self._folder}/{step}/{part}" for step in steps]
        return self._spark.read.schema(schema).parquet(*folders)

    def _commit(
        self, step: SharedPath, filters: DigestFilters, **changes: object
    ) -> None:
        filters.rows.write.parquet(f"{step}/filters")
        version_number = self._version.number + 1
        changes |= {
            "number": version_number,
            "shards": filters.shards,
            "filters": [step.name],
        }
        version = replace(self._version, **changes)
        (self._versions / f"{version_number:010d}.json").create_text(
            json.dumps(asdict(version))
        )
        self._version = version


def _assign_addresses(documents: DataFrame, first_address: int) -> DataFrame:
    """Build the content rows. An address's high bits identify the writing task and bucket slot."""
    text = coalesce("text", lit(""))
    content = reduce(lambda acc, char: F.replace(acc, lit(char)), WHITE_SPACE, text)
    return documents.select(
        (monotonically_increasing_id() + first_address).alias("address"),
        col("doc_id").cast("long"),
        length(text).cast("long").alias("n_chars"),
        content.alias("content"),
    ).withColumns(
        {
            "digest": digest_of(col("content")),
            BUCKET_SLOT_COLUMN: shiftright("address", ROW_BITS),
        }
    )


def _distinct_digests(rows: DataFrame) -> DataFrame:
    return rows.select("digest").distinct()


def _fetch_content(content: Sequence[DataFrame], wanted: DataFrame) -> DataFrame:
    """Fetch the content at each ``address`` in ``wanted``.

    Each bitmap needs at most one bit per row of a single task.
    """
    address = col("address")
    word_index = shiftright(address % (1 << ROW_BITS), 6)
    bit_mask = single_bit(address)
    with_slots = wanted.withColumn(BUCKET_SLOT_COLUMN, shiftright(address, ROW_BITS))
    bitmaps = materialize(
        build_bitmaps(with_slots, word_index, bit_mask, BUCKET_SLOT_COLUMN), "wanted"
    ).hint("shuffle_hash")
    is_requested = has_bits(col("bitmap"), word_index, bit_mask)
    return union_all(
        *[
            part.join(bitmaps, BUCKET_SLOT_COLUMN).filter(is_requested).drop("bitmap")
            for part in content
        ]
    )


def _compare(texts: DataFrame) -> DataFrame:
    """Return each digest's distinct text count (``contents``) and lowest address (``text_id``)."""
    distinct_texts = texts.groupBy("digest", "content").agg(
        F.min("address").alias("text_id")
    )
    aggregates = count("*").alias("contents"), F.min("text_id").alias("text_id")
    return materialize(distinct_texts.groupBy("digest").agg(*aggregates), "findings")


def _with_text_ids(
    candidates: DataFrame, hits: DataFrame, digest_stats: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add ``text_id`` to each candidate. Different texts with colliding digests get distinct ids.

    Including ``origin`` in the join key reduces skew from frequent digests.
    """
    by_origin = hits.select("origin", "digest").join(
        digest_stats.filter("contents = 1"), "digest"
    )
    verified = candidates.join(by_origin, ["origin", "digest"])
    collisions = digest_stats.filter("contents > 1")
    if collisions.isEmpty():
        return verified
    text_id = (
        F.min("address").over(Window.partitionBy("digest", "content")).alias("text_id")
    )
    resolved_collisions = semi_join(texts, collisions, ["digest"]).select(
        "address", text_id
    )
    return union_all(verified, candidates.join(resolved_collisions, "address"))
