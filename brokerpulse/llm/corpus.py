"""Helpers to read corpus tables, split and sample them deterministically, and add columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from brokerpulse.llm.texts import run_offsets
from brokerpulse.operators.joins import semi_join
from brokerpulse.operators.ranking import top_k_per_group
from brokerpulse.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# ``monotonically_increasing_id`` puts the row index in these low bits and the partition ID above.
ROW_BITS = 33

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python workers, unless already configured.

    The default suits short rows; with full documents it uses hundreds of megabytes per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``benchmark``; limit Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    Expanding with a generator evaluates the struct once per row. A plain projection would be
    re-evaluated by every filter on one of its fields.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    replaced_columns = [df[name] for name in df.columns if name.lower() in field_names]
    return df.select("*", fields).drop(*replaced_columns)


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Materialize ``df`` and add a global 1-based ``rank``. Ties are broken arbitrarily.

    Each range partition is numbered independently. Only partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("rank", monotonically_increasing_id()), "ranges"
    )
    partition_id = shiftright("rank", ROW_BITS).cast("int")
    row_index = col("rank") % (1 << ROW_BITS)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = run_offsets([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])
    return numbered.withColumn("rank", get(lit(offsets), partition_id) + row_index + 1)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % num_folds`` is ``fold``. Null IDs are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def deterministic_uniform(salt: str, *columns: Column | str) -> Column:
    """Hash the salt and columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` labelled rows, one per ``doc_id``, adding a ``label`` column.

    Null labels and documents with conflicting labels are ignored.
    """
    consistent_label = when(
        F.min(label_col) == F.max(label_col), F.min(label_col)
    ).alias("label")
    valid_labels = semi_join(
        labels.groupBy("doc_id").agg(consistent_label).dropna(), df, ["doc_id"]
    )
    valid_labels = materialize(valid_labels, "labels")
    sample_key = deterministic_uniform("sample", "doc_id")
    # Prefilter so only about twice the sample size is sorted, regardless of the label count.
    candidates = valid_labels.filter(sample_key * valid_labels.count() < 2 * size)
    sampled = candidates.orderBy(sample_key, "doc_id").limit(size)
    labelled = df.join(broadcast(sampled), "doc_id")
    deduplicated = top_k_per_group(labelled, ["doc_id"], [xxhash64(*df.columns)], 1)
    return materialize(deduplicated.select(*df.columns, "label"), "labelled")
