"""Text tokenization, as a Spark expression or vectorized over an Arrow array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split

from tickwright.llm.arrays import lengths_to_offsets, pack, unpack_binary

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Byte translation tables. Both lowercase A-Z; the second also maps non-alphanumeric ASCII to spaces.
LOWERCASE_TRANSLATION = bytes(range(256)).lower()
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TRANSLATION
)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def places_in(self, known_tokens: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary entry in ``known_tokens``, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, value_set=known_tokens)
            .fill_null(-1)
            .to_numpy()
        )


def split_words(
    texts: pa.Array, translation: bytes | None = LOWERCASE_TRANSLATION
) -> TokenizedTexts:
    """Apply the byte translation, then split on ASCII whitespace. Null text yields no tokens."""
    data, offsets = unpack_binary(texts, np.uint8)
    translated = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    tokens = pc.ascii_split_whitespace(pack(translated, offsets).view(pa.string()))
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_nonempty).dictionary_encode()
    token_offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)
