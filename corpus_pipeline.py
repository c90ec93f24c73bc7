"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus folder. Any model a stage needs is fitted on ``docs``. All stages but the
last return only the columns of ``documents``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from brokerpulse.llm.corpus import DOCUMENT_COLUMNS, read_corpus, limit_arrow_batch_size
from brokerpulse.llm.domains import (
    derive_domain_labels,
    fit_domain_model,
    with_domain_posteriors,
)
from brokerpulse.llm.language_id import fit_language_codebook, identify_languages
from brokerpulse.llm.mixing import fit_mixture, replicate_rows, with_copy_counts
from brokerpulse.llm.packing import tokenize_and_split, pack_pieces
from brokerpulse.llm.secret_scan import redact_secrets
from brokerpulse.llm.simhash import drop_near_duplicates
from brokerpulse.llm.tokenizing import resolve_tokenizer_path
from brokerpulse.sources.scratch import materialize, staging


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The language model is fitted on rows with a ``lang`` and applied to all rows, labelled or not.
    If no row has a ``lang``, only texts without letters are dropped.
    """
    docs = _select_document_columns(spark, docs)
    identified_df = identify_languages(docs, fit_language_codebook(docs))
    return identified_df.filter("accepted").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and repeated rows, keeping the lowest id."""
    return drop_near_duplicates(_select_document_columns(spark, docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` for modified texts."""
    redacted_df = redact_secrets(_select_document_columns(spark, docs))
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target share, using the corpus's ``labels`` table.

    Upsampling would reintroduce duplicates, so a domain below its target is kept in full and its
    shortfall is logged. If no document has a label, all are kept.
    """
    docs = _select_document_columns(spark, docs)
    model = fit_domain_model(
        docs, derive_domain_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )
    posteriors_df = with_domain_posteriors(docs, model)
    with staging():
        # Classify the texts twice to avoid materializing another copy of them.
        projected_df = materialize(
            posteriors_df.select("n_tokens", "posterior"), "memberships"
        )
        mixture = fit_mixture(projected_df, model.domains, max_rate=1.0)
    return replicate_rows(with_copy_counts(posteriors_df, mixture)).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and sequence position.

    A null or empty text yields only the EOS token. Use ``packing.assemble_sequences`` to
    concatenate the pieces.
    """
    pieces_df = tokenize_and_split(
        _select_document_columns(spark, docs),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet.

    Once an output is written, the previous output and the stage's temporary files are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    with staging() as staging_area:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
            staging_area.sweep(docs)
        return staging_area.keep(docs)


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(spark)
    return docs.select(*DOCUMENT_COLUMNS)
