"""Train a GRU language model on the corpus and use it to score full documents.

Training runs for one epoch, split into a few phases. In each phase, texts are hash-partitioned into
shards, a model replica is trained on each shard in hash order, and Spark averages the replicas
weighted by token count. The model is therefore independent of file layout and cluster size.

Tasks receive the network and a bounded-size lexicon. The full vocabulary grows with the corpus, so
it stays in a DataFrame, and only out-of-lexicon words are joined against it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from brokerpulse.llm.corpus import deterministic_uniform
from brokerpulse.llm.gru import Gru, Trainer, frequency_classes
from brokerpulse.llm.lexicon import (
    SMOOTHING,
    EncodedBlock,
    Lexicon,
    build_lexicon,
    count_words,
)
from brokerpulse.llm.texts import iter_document_blocks, batch_by_size, iter_text_blocks
from brokerpulse.operators.joins import join_lookup_salted
from brokerpulse.sources.scratch import materialize

# (fraction of texts, learning rate) per phase. Early phases are shorter so that replicas are
# averaged more often while they are still prone to diverge.
PHASES = ((0.05, 0.02), (0.15, 0.02), (0.3, 0.01), (0.5, 0.004))
SHARD_TOKENS = 1 << 20

_SYMBOLS_IN_MEMORY = 1 << 23
_PARAMETERS_PER_ROW = 256


@dataclass(frozen=True)
class LanguageModel:
    word_counts: DataFrame
    lexicon: Lexicon
    network: Gru
    parameters: np.ndarray


def fit_language_model(
    documents: DataFrame,
    own_symbols: int = 3074,
    listed_words: int = 1 << 17,
    embedding_size: int = 16,
    hidden_size: int = 16,
    bptt_steps: int = 16,
    phases: Sequence[tuple[float, float]] = PHASES,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count words and train the model on the full ``text`` of every row, including duplicates.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. Null text is treated as
    empty. Backpropagation is truncated to ``bptt_steps`` tokens. ``listed_words`` only controls how
    much data is joined and does not affect scores. Larger shards improve the model but reduce
    parallelism. Empty input leaves the network untrained.
    """
    word_counts = materialize(count_words(documents), "words")
    lexicon = build_lexicon(word_counts, documents.count(), listed_words, own_symbols)
    classes = frequency_classes(lexicon.masses)
    network = Gru(classes, lexicon.end_symbol, embedding_size, hidden_size)
    parameters = network.initial_parameters(lexicon.masses)
    fractions, learning_rates = zip(*phases, strict=True)
    bounds = np.cumsum([0, *fractions]).tolist()
    phase_key = deterministic_uniform("phase", "doc_id") * bounds[-1]
    for (low, high), learning_rate in zip(
        pairwise(bounds), learning_rates, strict=True
    ):
        phase_df = documents.filter((phase_key >= low) & (phase_key < high))
        n_shards = max(
            round(lexicon.tokens * (high - low) / bounds[-1] / shard_tokens), 1
        )
        trainer = Trainer(network, parameters, learning_rate, bptt_steps)
        parameters = _train_and_average_replicas(phase_df, n_shards, lexicon, trainer)
    return LanguageModel(word_counts, lexicon, network, parameters)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text under the network, and ``base_score`` is the
    smoothed unigram baseline. A token is known if it occurred in training. Null or empty text has
    only the end-of-text token. Rows with a null or duplicate ID are scored independently, and other
    columns are ignored.
    """
    lexicon = model.lexicon
    network = model.network
    parameters = model.parameters

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (ids, lexicon.encode(block)) for ids, block in iter_document_blocks(batches)
        )
        for chunk in batch_by_size(
            blocks, lambda block: len(block[1].symbols), _SYMBOLS_IN_MEMORY
        ):
            doc_ids, encoded = zip(*chunk, strict=True)
            *numeric_fields, unlisted = zip(*encoded, strict=True)
            merged = EncodedBlock(
                *map(np.concatenate, numeric_fields), pa.concat_arrays(unlisted)
            )
            log_likelihoods = network.log_likelihoods(
                parameters, merged.symbols, merged.n_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(doc_ids),
                    "n_tokens": merged.n_tokens,
                    "n_known": merged.n_known,
                    "log_counts": merged.log_counts,
                    "score": log_likelihoods / math.log(10) + merged.log_spelling,
                    "unlisted": merged.unlisted,
                }
            )

    scores = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition,
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double,"
        " unlisted array<string>",
    )
    # Materialize the row IDs before use so they stay stable across task retries.
    scores = materialize(
        scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    # Salt the join to handle skew: a word that was rare in training can occur in most scored texts.
    unlisted = scores.select("row", explode("unlisted").alias("word"))
    unlisted_stats = (
        join_lookup_salted(unlisted, model.word_counts, "word")
        .groupBy("row")
        .agg(
            count("count").alias("more_known"),
            F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("more"),
        )
    )
    log_total = math.log10(lexicon.tokens + SMOOTHING * (lexicon.types + 1))
    log_unlisted = zeroifnull("more")
    return scores.join(unlisted_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (col("log_counts") + log_unlisted - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("score") + log_unlisted).alias("score"),
    )


def _train_and_average_replicas(
    documents: DataFrame, n_shards: int, lexicon: Lexicon, trainer: Trainer
) -> np.ndarray:
    """Train one replica of ``trainer`` per shard and return the token-weighted mean parameters.

    Only the encoded symbols are shuffled, packed into the smallest integer type that fits.
    """
    symbol_dtype = np.min_scalar_type(len(lexicon.masses))

    @arrow_udf("binary")
    def encode_symbols(texts: pa.Array) -> pa.Array:
        symbols = np.concatenate(
            list(map(lexicon.symbols, iter_text_blocks(texts)))
        ).astype(symbol_dtype)
        sequences = np.split(
            symbols, np.flatnonzero(symbols == lexicon.end_symbol)[:-1] + 1
        )
        return pa.array(map(bytes, sequences), pa.binary())

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            sequence for batch in batches for sequence in batch["symbols"].to_pylist()
        )
        n_tokens = 0
        for chunk in batch_by_size(
            sequences, len, _SYMBOLS_IN_MEMORY * symbol_dtype.itemsize
        ):
            symbols = np.frombuffer(b"".join(chunk), symbol_dtype)
            trainer.train(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            offsets = np.arange(0, len(trainer.parameters), _PARAMETERS_PER_ROW)
            values = np.split(trainer.parameters, offsets[1:])
            yield pa.record_batch(
                {"first": offsets, "values": values, "seen": [n_tokens] * len(offsets)}
            )

    encoded = documents.select("doc_id", encode_symbols("text").alias("symbols"))
    hashed = encoded.select(xxhash64("doc_id", "symbols").alias("place"), "symbols")
    partitioned = hashed.repartitionById(
        n_shards, pmod("place", lit(n_shards)).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("place")
    replicas = ordered.mapInArrow(
        train_partition, "first bigint, values array<float>, seen bigint"
    )
    mean = Summarizer.mean(array_to_vector(col("values")), col("seen").cast("double"))
    means = (
        replicas.groupBy("first")
        .agg(vector_to_array(mean, "float32").alias("values"))
        .toArrow()
    )
    if not len(means):
        return trainer.parameters
    return means.sort_by("first")["values"].combine_chunks().flatten().to_numpy()
