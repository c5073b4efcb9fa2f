"""Logistic regression for document defects, using surface, spelling and indicator term features.

Words and their stems are hashed into a fixed number of buckets, and every bucket with enough
evidence gets a weight. This puts no limit on the number or length of the indicator terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, posexplode, zeroifnull

from tickwright.llm.arrays import (
    Batches,
    offsets_to_segment_ids,
    pack,
    splitmix64_mix,
    iter_text_chunks,
    unpack_binary,
)
from tickwright.llm.spelling import apply_rot13, rare_trigram_ratios
from tickwright.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts, split_words

# Byte classes whose ratios are features: uppercase letters, digits, newlines, punctuation, symbols.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b"\n",
    b".,;:",
    b"!#$%&*+<=>?@[\\]^_`{|}~",
)
_BYTE_CLASS_LOOKUP = bytes(
    next((n for n, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars), 0)
    for byte in range(256)
)
_STEM_LETTERS = 5
_N_HASH_BUCKETS = 1 << 24
# Minimum log-likelihood ratio of an indicator term; about one word in 100,000 reaches it by chance.
_MIN_INDICATOR_EVIDENCE = 9.0
# Minimum rare trigram ratio for a ROT13 copy to count as a clear example of gibberish.
_GIBBERISH_THRESHOLD = 0.2
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class IndicatorTerms:
    """Sorted hash buckets (``slots``) that indicate a defect, with weights between 0.5 and 1."""

    slots: np.ndarray
    weights: np.ndarray

    def weights_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the weight of each hash bucket, or zero if it is not an indicator."""
        if not len(self.slots):
            return np.zeros(len(buckets))
        indices = np.searchsorted(self.slots[:-1], buckets)
        return self.weights[indices] * (self.slots[indices] == buckets)


@dataclass(frozen=True)
class DefectModel:
    """Model for one defect: its indicator terms, feature weights and base rate in the sample."""

    name: str
    cues: IndicatorTerms
    weights: np.ndarray
    base_rate: float


def fit_defect_models(
    sample: DataFrame,
    names: Sequence[str],
    is_rare: np.ndarray,
    gibberish_name: str | None,
) -> list[DefectModel]:
    """Fit one model per defect on a bounded, persisted ``sample`` of ``text`` and ``marks``.

    ``marks`` holds a one-byte label per defect: 1 for positive, 0 for negative and -1 for unknown.
    Defects that lack either positive or negative examples cannot be learned and are skipped.
    ``is_rare`` is the corpus's rare trigram mask. Labeled data rarely includes gibberish, so the
    training set for ``gibberish_name`` is augmented with ROT13 copies of its negative examples.
    """
    labels = sample.select(posexplode("marks").alias("defect", "mark")).where(
        "mark >= 0"
    )
    base_rates = dict(labels.groupBy("defect").agg(avg("mark")).collect())
    base_rates = {
        defect: rate for defect, rate in sorted(base_rates.items()) if 0 < rate < 1
    }
    models = []
    for defect, rate in base_rates.items():
        labeled_df = sample.select("text", col("marks")[defect].alias("mark")).where(
            "mark >= 0"
        )
        indicators = _fit_indicator_terms(labeled_df, rate)
        build_examples = partial(
            _build_training_examples,
            indicators,
            is_rare,
            names[defect] == gibberish_name,
        )
        examples = labeled_df.mapInArrow(
            build_examples, "features binary, mark tinyint"
        ).toArrow()
        features = unpack_binary(examples["features"], np.float64)[0].reshape(
            examples.num_rows, -1
        )
        weights = _fit_logistic(features, examples["mark"].to_numpy())
        models.append(DefectModel(names[defect], indicators, weights, rate))
    return models


def defect_logits(
    models: Sequence[DefectModel], is_rare: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    """Return, for each model, the log-odds that each text has the model's defect."""
    features = _extract_features(texts, is_rare, [model.cues for model in models])
    return [matrix @ model.weights for matrix, model in zip(features, models)]


def _fit_indicator_terms(labeled_df: DataFrame, base_rate: float) -> IndicatorTerms:
    """Select hash buckets whose texts are mostly positive, significantly above the base rate.

    A weight is the bucket's positive rate, rescaled so that the base rate is 0 and 100% is 1.
    """
    counts = labeled_df.mapInArrow(
        _count_document_frequencies, "slot int, n_texts bigint, n_marked double"
    )
    n_texts = F.sum("n_texts")
    n_positive = F.sum("n_marked")
    rate = n_positive / n_texts
    evidence = n_positive * log(rate / base_rate) + zeroifnull(
        (n_texts - n_positive) * log((1 - rate) / (1 - base_rate))
    )
    weight = ((rate - base_rate) / (1 - base_rate)).cast("float")
    scores = counts.groupBy("slot").agg(
        weight.alias("weight"), evidence.alias("evidence")
    )
    indicators = scores.where(
        (col("weight") > 0.5) & (col("evidence") >= _MIN_INDICATOR_EVIDENCE)
    )
    table = indicators.select("slot", "weight").toArrow().sort_by("slot")
    return IndicatorTerms(table["slot"].to_numpy(), table["weight"].to_numpy())


def _hash_terms(terms: TokenizedTexts) -> np.ndarray:
    """Return the hash bucket of each vocabulary entry."""
    entries = terms.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)
    return (hashes % _N_HASH_BUCKETS).astype(np.int32)


def _stem_words(words: TokenizedTexts) -> TokenizedTexts:
    """Truncate words to a prefix plus a stem marker, so that indicators match inflected forms."""
    stems = pc.utf8_replace_slice(
        words.vocabulary, _STEM_LETTERS, 2**31, "-"
    ).dictionary_encode()
    return TokenizedTexts(
        stems.dictionary, stems.indices.to_numpy()[words.ids], words.offsets
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], ALPHANUMERIC_TRANSLATION)
        for terms in (words, _stem_words(words)):
            pairs = np.unique_counts(
                offsets_to_segment_ids(terms.offsets) << 32 | terms.ids
            ).values
            ids = pairs & 0xFFFFFFFF
            labels = chunk["mark"].to_numpy()[pairs >> 32]
            n_positive = np.bincount(ids, labels).astype(float)
            yield pa.record_batch(
                {
                    "slot": _hash_terms(terms),
                    "n_texts": np.bincount(ids),
                    "n_marked": n_positive,
                }
            )


def _build_training_examples(
    indicators: IndicatorTerms,
    is_rare: np.ndarray,
    add_gibberish: bool,
    batches: Batches,
) -> Batches:
    def build_batch(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
        [features] = _extract_features(texts, is_rare, [indicators])
        packed = pack(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])
        return pa.record_batch({"features": packed, "mark": labels})

    for chunk in iter_text_chunks(batches):
        labels = chunk["mark"].to_numpy()
        yield build_batch(chunk["text"], labels)
        if add_gibberish and not labels.all():
            synthetic = apply_rot13(chunk["text"].filter(labels == 0))
            synthetic = synthetic.filter(
                rare_trigram_ratios(synthetic, is_rare) >= _GIBBERISH_THRESHOLD
            )
            if len(synthetic):
                yield build_batch(synthetic, np.ones(len(synthetic), np.int8))


def _extract_features(
    texts: pa.Array, is_rare: np.ndarray, indicator_sets: Sequence[IndicatorTerms]
) -> list[np.ndarray]:
    """Build one feature matrix per set of indicator terms, with one row per text."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    stems = _stem_words(words)
    text_ids = offsets_to_segment_ids(words.offsets)
    word_buckets = _hash_terms(words)
    stem_buckets = _hash_terms(stems)
    # Square the ratio, since a few rare trigrams carry no signal.
    shared_features = (
        _extract_surface_features(texts, words),
        rare_trigram_ratios(texts, is_rare) ** 2,
    )
    features = []
    for indicators in indicator_sets:
        weights = (
            indicators.weights_of(word_buckets)[words.ids],
            indicators.weights_of(stem_buckets)[stems.ids],
        )
        totals = np.bincount(text_ids, np.maximum(*weights), len(texts))
        density = np.sqrt(totals / np.maximum(1, words.counts))
        features.append(np.column_stack([*shared_features, np.log1p(totals), density]))
    return features


def _extract_surface_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Build the intercept, byte class ratio, repetition, word length and text length features."""
    data, offsets = unpack_binary(texts, np.uint8)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    n_chars = np.maximum(1, pc.utf8_length(texts).fill_null(0).to_numpy())
    n_words = np.maximum(1, words.counts)
    class_ratios = (
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        / n_chars
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    )
    repeat_ratios = (
        _count_repeated_ngrams(words, length) / n_words for length in (2, 4)
    )
    length_features = (np.log(n_chars / n_words), n_words**-0.5, 1 / (1 + n_words / 32))
    return np.column_stack(
        [np.ones(len(texts)), *class_ratios, *repeat_ratios, *length_features]
    )


def _count_repeated_ngrams(words: TokenizedTexts, length: int) -> np.ndarray:
    """Count, per text, the n-grams of ``length`` words that duplicate an earlier one."""
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(text_ids[length - 1 :] == text_ids[: 1 - length])
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(length):
        hashes = splitmix64_mix(
            hashes + words.ids[starts + step].astype(np.uint64) + np.uint64(1)
        )
    # Put the text id in the high bits so that a single sort groups each text's duplicate n-grams.
    text_bits = len(words.offsets).bit_length()
    keys = np.sort(
        text_ids[starts].astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    repeat_text_ids = keys[1:][keys[1:] == keys[:-1]] >> (64 - text_bits)
    return np.bincount(repeat_text_ids.astype(np.intp), minlength=len(words.counts))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a ridge penalty on standardized weights."""
    penalty = np.diag(_RIDGE_PENALTY * features.var(axis=0) + 1e-6)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 * np.tanh(0.5 * features @ weights) + 0.5
        gradient = features.T @ (predicted - labels) + penalty @ weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if gradient @ step < 1e-10:
            break
    return weights
