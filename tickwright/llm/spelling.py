"""Score how far a text's spelling deviates from its corpus, using letter trigram frequencies.

Only the letters A-Z are counted, case-insensitively. This keeps the frequency table a fixed size
and ensures that text in other scripts is never classified as gibberish.
"""

from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import Batches, pack, iter_text_chunks, unpack_binary

_N_CODES = 1 << 15
_LETTER_NUMBERS = bytes(
    ascii_lowercase.encode().find(b) + 1 for b in bytes(range(256)).lower()
)
_IS_LETTER = np.isin(np.arange(32), np.arange(1, 27))
_IS_TRIGRAM = (_IS_LETTER[:, None, None] & _IS_LETTER[:, None] & _IS_LETTER).ravel()
_ROT13 = bytes(
    b - n + (n + 12) % 26 + 1 if n else b for b, n in enumerate(_LETTER_NUMBERS)
)
# A trigram is rare if its count is below this fraction of the count expected for uniform letters.
_RARITY_THRESHOLD = 0.5
# Added to every text's length so that one unusual word does not dominate a short text's score.
_SMOOTHING_BYTES = 32


def find_rare_trigrams(texts: DataFrame) -> np.ndarray:
    """Return a mask, indexed by trigram code, of the rare trigrams in the ``text`` column."""
    partial_counts = texts.select("text").mapInArrow(
        _count_trigrams, "code bigint, count bigint"
    )
    totals = partial_counts.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_N_CODES)
    counts[totals["code"].to_numpy()] = totals["count"].to_numpy()
    return _IS_TRIGRAM & (counts < _RARITY_THRESHOLD * counts[_IS_TRIGRAM].mean())


def rare_trigram_ratios(texts: pa.Array, is_rare: np.ndarray) -> np.ndarray:
    """Return the smoothed fraction of each text's byte positions that start a rare trigram."""
    codes, offsets = _trigram_codes(texts)
    n_rare = np.diff(np.searchsorted(np.flatnonzero(is_rare[codes]), offsets))
    return n_rare / (np.diff(offsets) + _SMOOTHING_BYTES)


def apply_rot13(texts: pa.Array) -> pa.Array:
    """Apply ROT13 to produce gibberish with the same surface features as the input texts."""
    data, offsets = unpack_binary(texts, np.uint8)
    rotated = np.frombuffer(data.tobytes().translate(_ROT13), np.uint8)
    return pack(rotated, offsets).view(pa.string())


def _count_trigrams(batches: Batches) -> Batches:
    counts = np.zeros(_N_CODES, np.int64)
    for chunk in iter_text_chunks(batches):
        counts += np.bincount(_trigram_codes(chunk["text"])[0], minlength=_N_CODES)
    observed_codes = np.flatnonzero(counts * _IS_TRIGRAM)
    yield pa.record_batch({"code": observed_codes, "count": counts[observed_codes]})


def _trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram code at each byte position, and the text offsets.

    Codes use five bits per letter and are zero where fewer than three bytes remain in the text.
    """
    data, offsets = unpack_binary(texts, np.uint8)
    letter_numbers = data.tobytes().translate(_LETTER_NUMBERS) + bytes(2)
    letters = np.frombuffer(letter_numbers, np.uint8).astype(np.uint16)
    codes = letters[:-2] << 10 | letters[1:-1] << 5 | letters[2:]
    for from_end in (1, 2):
        codes[offsets[offsets >= from_end] - from_end] = 0
    return codes, offsets
