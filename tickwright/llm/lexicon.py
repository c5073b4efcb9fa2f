"""Corpus word counts and the mapping from words to the language model's output units.

Each of the most frequent words has a dedicated unit. All other words are hashed into shared units
by their last two characters. A word's probability within its unit is (count + 1) / mass, where mass
is the unit's total smoothed count, including one extra count reserved for out-of-vocabulary words.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    right,
    when,
    zeroifnull,
)

from tickwright.llm.arrays import Batches, iter_text_chunks
from tickwright.llm.gru import END_TOKEN_ID
from tickwright.llm.words import TokenizedTexts, split_words

# Words are never empty, so the empty string can represent the end-of-document token.
END_WORD = ""

_SUFFIX_LENGTH = 2
_MAX_WORD_LENGTH = 64
_COUNT_BUFFER_BYTES = 32 << 20


@dataclass(frozen=True)
class Lexicon:
    """Size-limited word counts shipped to tasks: the end token, then the most frequent words.

    The first ``n_own`` words have dedicated units. ``mass`` has one entry per unit. ``n_tokens``
    and ``n_distinct`` are totals over the full corpus.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @property
    def unit_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every unit ID."""
        return np.min_scalar_type(len(self.mass))

    def units(self, words: TokenizedTexts, lexicon_idx: np.ndarray) -> np.ndarray:
        """Encode texts as concatenated unit IDs, appending the end token to each text.

        ``lexicon_idx`` gives each vocabulary word's index in the lexicon. It may be negative for
        words without a dedicated unit.
        """
        suffixes = pc.utf8_slice_codeunits(
            words.vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(s.encode()) for s in suffixes.dictionary.to_pylist()], int
        )
        shared_ids = self.n_own + hashes[suffixes.indices.to_numpy()] % (
            len(self.mass) - self.n_own
        )
        has_dedicated_unit = (lexicon_idx >= 0) & (lexicon_idx < self.n_own)
        unit_ids = np.where(has_dedicated_unit, lexicon_idx, shared_ids).astype(
            self.unit_type
        )
        return np.insert(unit_ids[words.ids], words.offsets[1:], END_TOKEN_ID)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text`` (A-Z lowercased) and of the end token."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words_in_batches, "word string, count bigint"
    )
    # Repartition first to skip map-side aggregation: the counts are already pre-aggregated, and
    # most words are too rare to benefit from another pass.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def build_lexicon(counts: DataFrame, n_units: int, max_words: int) -> Lexicon:
    """Build a lexicon of the top ``max_words`` words by frequency, skipping overlong words.

    Up to three quarters of the units are dedicated to individual words.
    """
    word, count = col("word"), col("count")
    n_tokens, n_distinct, n_end_tokens = counts.agg(
        zeroifnull(F.sum(count)), F.count("*"), F.max(when(word == END_WORD, count))
    ).first()
    short_words = counts.where(octet_length(word).between(1, _MAX_WORD_LENGTH))
    top_words = short_words.orderBy(count.desc(), word).limit(max_words).toArrow()
    words = pa.concat_arrays(
        [pa.array([END_WORD]), *top_words["word"].cast(pa.string()).chunks]
    )
    lexicon_counts = np.concatenate(
        [[n_end_tokens or 0], top_words["count"].to_numpy()]
    )
    n_dedicated = min(len(words), n_units * 3 // 4)

    mass = np.ones(n_units)
    mass[:n_dedicated] += lexicon_counts[:n_dedicated]
    dedicated_words = counts.sparkSession.createDataFrame(
        pa.table({"word": words[:n_dedicated]})
    )
    hashed_words = counts.join(broadcast(dedicated_words), "word", "left_anti")
    unit_col = n_dedicated + crc32(right(word, lit(_SUFFIX_LENGTH))) % (
        n_units - n_dedicated
    )
    for unit_id, total in (
        hashed_words.groupBy(unit_col).agg(F.sum(count + 1)).collect()
    ):
        mass[unit_id] += total
    return Lexicon(words, lexicon_counts, n_dedicated, mass, n_tokens, n_distinct)


def _count_words_in_batches(batches: Batches) -> Batches:
    partial_counts = []
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        partial_counts.append(
            pa.record_batch({"word": words.vocabulary, "count": np.bincount(words.ids)})
        )
        partial_counts.append(
            pa.record_batch({"word": [END_WORD], "count": [len(chunk)]})
        )
        if sum(batch.nbytes for batch in partial_counts) >= _COUNT_BUFFER_BYTES:
            yield from _merge_word_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_word_counts(partial_counts)


def _merge_word_counts(partial_counts: list[pa.RecordBatch]) -> Batches:
    by_word = pa.Table.from_batches(partial_counts).group_by("word", use_threads=False)
    return (
        by_word.aggregate([("count", "sum")])
        .rename_columns(["word", "count"])
        .to_batches()
    )
