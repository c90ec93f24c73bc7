"""Queries that run each corpus operator on a full corpus table with its production settings.

Results contain counts and checksums instead of texts and token ids, so runs are easy to compare.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    sha2,
    size,
    to_json,
    transform,
)

from brokerpulse.llm.co_training import classify_quality
from brokerpulse.llm.corpus import in_fold, read_corpus
from brokerpulse.llm.domains import (
    derive_domain_labels,
    fit_domain_model,
    with_domain_posteriors,
)
from brokerpulse.llm.exact_dedup import find_exact_duplicates
from brokerpulse.llm.importance import fit_importance, resample, with_importance
from brokerpulse.llm.language_id import fit_language_codebook, identify_languages
from brokerpulse.llm.language_model import fit_language_model, score_documents
from brokerpulse.llm.lexical_search import search_documents
from brokerpulse.llm.line_rules import (
    clean_lines,
    is_short_or_repetitive,
    with_word_statistics,
)
from brokerpulse.llm.mixing import fit_mixture, with_copy_counts
from brokerpulse.llm.packing import tokenize_and_split, pack_pieces
from brokerpulse.llm.secret_scan import GENERIC_RULES, find_secrets
from brokerpulse.llm.simhash import find_near_duplicate_groups
from brokerpulse.llm.token_store import TokenStore
from brokerpulse.llm.tokenizing import resolve_tokenizer_path
from brokerpulse.llm.top_k import exact_top_k, quantise
from brokerpulse.sources.scratch import materialize, create_scratch_folder


def line_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word statistics, line filtering metrics and ``kept`` flag."""
    with_stats = with_word_statistics(
        read_corpus(spark, corpus_dir).select("doc_id", "text")
    )
    cleaned = clean_lines(with_stats).withColumn(
        "base_failed", is_short_or_repetitive()
    )
    return cleaned.select(
        *with_stats.drop("text").columns,
        "base_failed",
        (col("kept") & ~col("base_failed")).alias("kept"),
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
        length("clean_text").cast("long").alias("clean_chars"),
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return find_secrets(read_corpus(spark, corpus_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def packed_token_ids(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write bit-packed token shards and read back each document's location, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    store.write(read_corpus(spark, corpus_dir), tokenizer_path, end_id=1)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate component."""
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = find_near_duplicate_groups(read_corpus(spark, corpus_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the corpus from training."""
    documents = read_corpus(spark, corpus_dir).withColumn("held_out", in_fold(4, 2))
    codebook = fit_language_codebook(documents.filter(~col("held_out")))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), codebook
    ).drop("text")


def inner_product_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by integer inner product for every 50th embedding."""
    vectors = quantise(read_corpus(spark, corpus_dir, "embeddings"))
    return exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability, holding out 10% of the corpus from training."""
    documents = read_corpus(spark, corpus_dir)
    held_out = in_fold(10, 0)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and its position in a 2,048-token sequence."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        read_corpus(spark, corpus_dir), tokenizer_path, end_id=0
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability from content, page metadata and both combined.

    Labels for 20% of the documents are ``held_out`` for evaluation.
    """
    labels = read_corpus(spark, corpus_dir, "labels")
    held_out = in_fold(5, 0)
    scores = classify_quality(read_corpus(spark, corpus_dir), labels.filter(~held_out))
    return scores.withColumn("held_out", held_out)


def mixture_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies for the target mixture.

    Also reports the target and achieved token share of the document's most likely domain.
    """
    documents = read_corpus(spark, corpus_dir)
    labels = derive_domain_labels(documents, read_corpus(spark, corpus_dir, "labels"))
    model = fit_domain_model(documents, labels)
    memberships = with_domain_posteriors(
        documents.select("doc_id", "source", "text"), model
    )
    memberships = materialize(memberships.drop("text"), "memberships")
    mixture = fit_mixture(memberships, model.domains)
    domain_names = lit(model.domains).cast("array<string>")
    top_domain_idx = array_position("posterior", array_max("posterior")).cast("int") - 1

    def get_domain_share(tokens: np.ndarray) -> Column:
        return get(
            lit(tokens / (tokens.sum() or 1)).cast("array<double>"), top_domain_idx
        )

    return with_copy_counts(memberships, mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        get(domain_names, top_domain_idx).alias("domain"),
        to_json(map_from_arrays(domain_names, "posterior")).alias("posteriors"),
        "rate",
        "copies",
        get_domain_share(mixture.wanted).alias("wanted_share"),
        get_domain_share(mixture.expected).alias("achieved_share"),
    )


def importance_sample(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 5% sample."""
    documents = read_corpus(spark, corpus_dir).select("doc_id", "text")
    model = fit_importance(documents, read_corpus(spark, corpus_dir, "benchmark"))
    sampled = resample(with_importance(documents, model).drop("text"), percent=5)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, corpus_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 documents by lexical search score for each benchmark item."""
    items = read_corpus(spark, corpus_dir, "benchmark")
    return search_documents(read_corpus(spark, corpus_dir), items, k=10)
