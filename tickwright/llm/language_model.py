"""Document scoring with a GRU language model trained on the corpus.

Training runs for one epoch, processing shards sequentially. Each shard's documents are
hash-partitioned into *replicas* of roughly equal size. Each replica trains a copy of the current
weights on its own documents, and Spark averages the results, weighted by token count. The number of
shards and of replicas per shard both scale with the square root of the token count, so a larger
corpus gets more sequential steps as well as more parallelism. Only one unit ID per token is
persisted and shuffled, never the text, and a failed replica is retrained from the same weights.

Word counts cover the full vocabulary. The most frequent words are shipped to the tasks in the
lexicon, and the rest are looked up with a join.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from math import ceil, log, log10, sqrt
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tickwright.llm import gru
from tickwright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    iter_text_chunks,
)
from tickwright.llm.corpus import get_shuffle_partitions, text_job, select_texts
from tickwright.llm.lexicon import Lexicon, build_lexicon, count_words
from tickwright.llm.words import split_words
from tickwright.sources.storage import PersistFn, materialize, read_text, write_text

_ENCODED_SCHEMA = "replica int, draw bigint, units binary"
_REPLICA_WEIGHTS_SCHEMA = "n_tokens bigint, weights array<float>"
_TRAINING_CHUNK_BYTES = 1 << 20
_LEARNING_RATE_DECAY = 3
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, "
    "unlisted array<string>, log_shares double"
)
_SCORING_BATCH_TOKENS = 4 << 20
_SCORING_BATCH_ROWS = 50_000
_MAX_HASHED_WORDS = 1 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Network dimensions, training hyperparameters and the size of the lexicon shipped to tasks.

    ``n_shares`` is the minimum number of training shards, which applies to small corpora.
    """

    n_hidden: int = 16
    n_classes: int = 32
    class_size: int = 32
    window: int = 16
    n_lanes: int = 256
    learning_rate: float = 0.02
    n_shares: int = 3
    replica_tokens: int = 1 << 21
    n_listed_words: int = 1 << 16
    seed: int = 42

    def schedule(self, n_tokens: int) -> tuple[int, int]:
        """Return the number of shards and of replicas per shard for a corpus of this size."""
        n_replicas = n_tokens / self.replica_tokens
        n_shards = max(self.n_shares, ceil(sqrt(n_replicas)))
        return n_shards, max(1, ceil(n_replicas / n_shards))


@dataclass(frozen=True)
class LanguageModel:
    """The trained network, the lexicon shipped to tasks, and the persisted table of word counts."""

    weights: gru.Weights
    classes: np.ndarray
    lexicon: Lexicon
    counts: DataFrame

    def save(self, folder: str) -> None:
        """Save the model for scoring other corpora. Fails if ``folder`` already contains one."""
        self.counts.write.parquet(f"{folder}/counts")
        network = {
            "n_listed_words": len(self.lexicon.words) - 1,
            "classes": self.classes.tolist(),
            "weights": {name: values.tolist() for name, values in self.weights.items()},
        }
        write_text(
            self.counts.sparkSession, f"{folder}/network.json", json.dumps(network)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        counts = spark.read.parquet(f"{folder}/counts")
        network = json.loads(read_text(spark, f"{folder}/network.json"))
        weights = {
            name: np.array(rows, np.float32)
            for name, rows in network["weights"].items()
        }
        lexicon = build_lexicon(
            counts, len(weights["embedding"]), network["n_listed_words"]
        )
        return cls(weights, np.array(network["classes"]), lexicon, counts)


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on every token in the ``text`` column, including duplicate rows.

    Tokens are whitespace-separated words with A-Z lowercased, followed by one end-of-document
    token. Null text is treated as empty. Empty input returns the initial model, which is the
    add-one unigram model. The result depends only on the rows and settings, not on row order or
    partitioning.
    """
    texts = select_texts(docs)
    n_units = settings.n_classes * settings.class_size
    with text_job(docs.sparkSession, "language-model") as persist:
        counts = materialize(count_words(texts), "word-counts")
        lexicon = build_lexicon(counts, n_units, settings.n_listed_words)
        classes = gru.build_frequency_classes(lexicon.mass, settings.n_classes)
        weights = gru.initialize_weights(
            lexicon.mass, classes, settings.n_hidden, settings.seed
        )
        n_shards, n_replicas = settings.schedule(lexicon.n_tokens)
        encoded = _encode_documents(
            texts, lexicon, n_shards * n_replicas, settings.seed, persist
        )
        for shard_id in range(n_shards):
            lr = settings.learning_rate / (
                1 + _LEARNING_RATE_DECAY * shard_id / n_shards
            )
            make_trainer = partial(
                gru.Trainer, weights, classes, lr, settings.window, settings.n_lanes
            )
            train = partial(_train_replicas, make_trainer, lexicon.unit_type)
            replicas = _select_training_shard(encoded, n_replicas, shard_id).mapInArrow(
                train, _REPLICA_WEIGHTS_SCHEMA
            )
            weights = _average_replica_weights(replicas, weights)
    return LanguageModel(weights, classes, lexicon, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and log-probabilities for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of
    the full, untruncated text, and ``perplexity`` is derived from it. ``unigram_score`` is the
    add-one unigram baseline. Null text is treated as empty and has only the end-of-document token.
    Rows are scored independently, including duplicates and null IDs. Other columns are ignored,
    and empty input returns no rows.
    """
    lexicon = model.lexicon
    score_fn = partial(gru.log_likelihoods, model.weights, model.classes)
    scored = select_texts(docs).mapInArrow(
        partial(_score_batches, score_fn, lexicon), _SCORES_SCHEMA
    )
    with text_job(docs.sparkSession, "scoring"):
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scored"
        )
    # A shuffle hash join avoids sorting the many rare words, provided that each partition of the
    # counts fits in a task's hash table.
    use_hash_join = lexicon.n_distinct <= _MAX_HASHED_WORDS * get_shuffle_partitions(
        docs.sparkSession
    )
    rare_word_stats = (
        scored.select("row", explode("unlisted").alias("word"))
        .join(model.counts.hint("shuffle_hash" if use_hash_join else "merge"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(F.log10(col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    n_tokens = col("n_tokens")
    score = log_counts + col("log_shares")
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (
            log_counts - n_tokens * log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        ).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _encode_documents(
    texts: DataFrame, lexicon: Lexicon, n_replicas: int, seed: int, persist: PersistFn
) -> DataFrame:
    """Persist documents as unit IDs, sorted by replica so that each shard reads only its own."""
    hashed = texts.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    replica = pmod(xxhash64("draw"), lit(n_replicas)).cast("int").alias("replica")
    encoded = hashed.select(replica, "draw", "text").mapInArrow(
        partial(_encode_batches, lexicon), _ENCODED_SCHEMA
    )
    n_partitions = min(n_replicas, get_shuffle_partitions(texts.sparkSession))
    partition_id = (col("replica") / n_replicas * n_partitions).cast("int")
    return persist(
        encoded.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "replica"
        )
    )


def _select_training_shard(
    encoded: DataFrame, n_replicas: int, shard_id: int
) -> DataFrame:
    """Select one shard's documents, grouped by replica and in pseudorandom order within each."""
    first_replica = shard_id * n_replicas
    return (
        encoded.where(
            col("replica").between(first_replica, first_replica + n_replicas - 1)
        )
        .repartitionById(
            min(n_replicas, get_shuffle_partitions(encoded.sparkSession)), "replica"
        )
        .sortWithinPartitions("replica", "draw")
    )


def _encode_batches(lexicon: Lexicon, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        unit_ids = lexicon.units(words, words.places_in(lexicon.words[: lexicon.n_own]))
        packed = pack(unit_ids, lengths_to_offsets(words.counts + 1))
        yield chunk.drop_columns("text").append_column("units", packed)


def _train_replicas(
    start: Callable[[], gru.Trainer], unit_dtype: np.dtype, batches: Batches
) -> Batches:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, documents in groupby(rows, itemgetter("replica")):
        trainer, n_tokens = start(), 0
        for chunk in _iter_training_chunks(document["units"] for document in documents):
            unit_ids = np.frombuffer(chunk, unit_dtype)
            trainer.learn(unit_ids)
            n_tokens += len(unit_ids)
        flat_weights = np.concatenate(
            [values.ravel() for values in trainer.weights.values()]
        )
        yield pa.record_batch({"n_tokens": [n_tokens], "weights": [flat_weights]})


def _iter_training_chunks(documents: Iterable[bytes]) -> Iterator[bytearray]:
    """Concatenate whole documents into chunks by size, independent of Spark's batch boundaries."""
    chunk = bytearray()
    for document in documents:
        if len(chunk) >= _TRAINING_CHUNK_BYTES:
            yield chunk
            chunk = bytearray()
        chunk += document
    yield chunk


def _average_replica_weights(
    replicas: DataFrame, prev_weights: gru.Weights
) -> gru.Weights:
    """Return the mean of the replicas' weights, weighted by token count.

    Decimal sums are exact, so the result does not depend on summation order.
    """
    weighted = (col("weight").cast("double") * col("n_tokens")).cast("decimal(28,8)")
    means = (
        replicas.select("n_tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(
            (F.sum(weighted).cast("double") / F.sum("n_tokens"))
            .cast("float")
            .alias("mean")
        )
    )
    flat_weights = means.toArrow().sort_by("place")["mean"].to_numpy()
    if not len(flat_weights):
        return prev_weights
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in prev_weights.values()])
    )
    return {
        name: part.reshape(prev_weights[name].shape)
        for name, part in zip(prev_weights, parts)
    }


def _score_batches(
    score_fn: Callable[..., np.ndarray], lexicon: Lexicon, batches: Batches
) -> Batches:
    for batch, unit_ids in _coalesce_batches(
        _look_up_tokens(lexicon, chunk) for chunk in iter_text_chunks(batches)
    ):
        unit_log_probs = score_fn(unit_ids, batch["n_tokens"].to_numpy()) / log(10)
        log_shares = pa.array(unit_log_probs - batch["log_masses"].to_numpy())
        yield batch.drop_columns("log_masses").append_column("log_shares", log_shares)


def _look_up_tokens(
    lexicon: Lexicon, chunk: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return per-document lexicon statistics and the documents' concatenated unit IDs."""
    words = split_words(chunk["text"])
    lexicon_idx = words.places_in(lexicon.words)
    unit_ids = lexicon.units(words, lexicon_idx)
    log_counts = np.where(
        lexicon_idx >= 0, np.log10(lexicon.counts[lexicon_idx] + 1), 0
    )[words.ids]
    is_unlisted = (lexicon_idx < 0)[words.ids]
    unlisted_offsets = lengths_to_offsets(is_unlisted)[words.offsets]
    n_end_tokens = lexicon.counts[0]
    doc_starts = lengths_to_offsets(words.counts + 1)[:-1]
    columns = {
        "doc_id": chunk["doc_id"].take(np.arange(len(chunk))),
        "n_tokens": words.counts + 1,
        "n_known": words.counts - np.diff(unlisted_offsets) + (n_end_tokens > 0),
        "log_counts": np.bincount(
            offsets_to_segment_ids(words.offsets), log_counts, len(chunk)
        )
        + log10(n_end_tokens + 1),
        "unlisted": pa.ListArray.from_arrays(
            unlisted_offsets, words.vocabulary.take(words.ids[is_unlisted])
        ),
        "log_masses": np.add.reduceat(np.log10(lexicon.mass)[unit_ids], doc_starts),
    }
    return pa.record_batch(columns), unit_ids


def _coalesce_batches(
    chunks: Iterator[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Combine batches to amortize the time steps of the longest document over more documents."""
    batch_buffer, id_buffer = [], []
    for batch, unit_ids in chunks:
        batch_buffer.append(batch)
        id_buffer.append(unit_ids)
        if (
            sum(map(len, id_buffer)) >= _SCORING_BATCH_TOKENS
            or sum(map(len, batch_buffer)) >= _SCORING_BATCH_ROWS
        ):
            yield pa.concat_batches(batch_buffer), np.concatenate(id_buffer)
            batch_buffer, id_buffer = [], []
    if batch_buffer:
        yield pa.concat_batches(batch_buffer), np.concatenate(id_buffer)
