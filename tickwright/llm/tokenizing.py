"""Encode texts using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tickwright.llm.arrays import lengths_to_offsets, pack, unpack_binary
from tickwright.llm.words import split_words

_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 1024
# Words never contain whitespace, so as a dedicated token this unambiguously marks a word's end.
_WORD_SEPARATOR = "\n"


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer settings: the JSON ``definition`` and the end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and encodes each word independently.
    Common words are then encoded once and cached, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition from a file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TextEncoder:
    """A loaded tokenizer with a bounded cache of encoded words."""

    def __init__(self, tokenization: Tokenization):
        self._settings = tokenization
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(tokenization.end_id, *self._tokenizer.get_vocab().values())
        self._id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._remembered = _WORD_IDS_SCHEMA.empty_table()
        if tokenization.by_word:
            self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending the end id to each text."""
        ids, offsets = (
            self._by_word(texts) if self._settings.by_word else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._settings.end_id), np.diff(offsets) + 1

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(encoded).astype(self._id_type), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, translation=None)
        # Look up cached words in the batch vocabulary; the reverse would need a larger hash table.
        vocab_indices = pc.index_in(
            self._remembered["word"], value_set=words.vocabulary
        )
        hits = vocab_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words.vocabulary)), hits)
        cached_ids = self._remembered["ids"].filter(vocab_indices.is_valid())
        encoded = pa.concat_arrays(
            [*cached_ids.chunks, self._new_words(words.vocabulary.take(misses))]
        )
        row_indices = np.argsort(np.concatenate([hits, misses]))
        ids, offsets = unpack_binary(
            encoded.take(row_indices[words.ids]), self._id_type
        )
        return ids, offsets[words.offsets]

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode each word's token ids as bytes, and cache them if there is room.

        The most frequent words tend to appear first, so they are the ones that fill the cache.
        """
        parts = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            parts.append(self._ids(_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR))
        ids = np.concatenate(parts)
        is_separator = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        offsets = lengths_to_offsets(
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )
        encoded = pack(ids[~is_separator].astype(self._id_type), offsets)
        if len(words) and self._remembered.nbytes < _MAX_CACHE_BYTES:
            new_entries = pa.table([words, encoded], schema=_WORD_IDS_SCHEMA)
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        return encoded

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


class SharedEncoder:
    """Provides one ``TextEncoder`` per Python worker, reused across tasks.

    Loading a tokenizer is slow, and the library never frees the cache of a discarded instance.
    Workers retain broadcast values between tasks, so the encoder is cached in a broadcast value.
    """

    def __init__(self, spark: SparkSession, tokenization: Tokenization):
        self._held = spark.sparkContext.broadcast({"settings": asdict(tokenization)})

    def get(self) -> TextEncoder:
        """Return this worker's encoder, creating it on first use."""
        worker_state = self._held.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(
                Tokenization(**worker_state["settings"])
            )
        return worker_state["encoder"]
