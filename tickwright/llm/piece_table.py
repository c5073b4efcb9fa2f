"""Piece tables: texts represented as arrays of descriptors over immutable buffers.

A descriptor, or *piece*, holds a ``buffer`` index and a UTF-8 byte range. Splitting and reordering
operate only on descriptors. The bytes are read only when a text is rendered or hashed.
"""

import hashlib
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    elt,
    lit,
    struct,
    substring,
    transform,
)

from tickwright.llm.arrays import unpack_binary


class Piece(NamedTuple):
    """A descriptor for ``length`` bytes of a buffer at the zero-based offset ``start``."""

    buffer: int
    start: Column | int
    length: Column | int

    def split(self, length: Column | int) -> tuple["Piece", "Piece"]:
        """Split this piece into its first ``length`` bytes and the remainder."""
        remainder = Piece(self.buffer, self.start + length, self.length - length)
        return Piece(self.buffer, self.start, length), remainder


def pieces_to_column(pieces: Sequence[Piece]) -> Column:
    """Convert pieces to an array-of-structs column, the format stored in tables."""

    def to_struct(piece: Piece) -> Column:
        fields = piece._asdict().items()
        return struct(*(lit(value).cast("int").alias(name) for name, value in fields))

    return array(*map(to_struct, pieces))


def permuted(pieces: Sequence[Piece], order: Sequence[int]) -> list[Piece]:
    """Return the pieces reordered by the indices in ``order``."""
    return [pieces[index] for index in order]


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render_text(pieces: Column, *buffers: Column) -> Column:
    """Concatenate the byte ranges referenced by ``pieces`` into a string."""

    def read_piece(piece: Column) -> Column:
        buffer = elt(piece.buffer + 1, *(buffer.cast("binary") for buffer in buffers))
        return substring(buffer, piece.start + 1, piece.length).cast("string")

    return array_join(transform(pieces, read_piece), "")


def streamed_sha256(pieces: Column, *buffers: Column) -> Column:
    """Return the SHA-256 hex digest of the text in ``pieces`` without materializing the text."""
    return arrow_udf(_compute_digests, "string")(pieces, *buffers)


def _compute_digests(pieces: pa.Array, *buffers: pa.Array) -> pa.Array:
    unpacked = (unpack_binary(buffer, np.uint8) for buffer in buffers)
    views, row_offsets = zip(
        *((memoryview(data), offsets.tolist()) for data, offsets in unpacked)
    )
    descriptors = zip(*(field.to_pylist() for field in pieces.flatten().flatten()))
    digests = []
    for row, n_pieces in enumerate(
        pc.list_value_length(pieces).fill_null(0).to_pylist()
    ):
        hasher = hashlib.sha256()
        for buffer_index, start, length in islice(descriptors, n_pieces):
            offset = row_offsets[buffer_index][row] + start
            hasher.update(views[buffer_index][offset : offset + length])
        digests.append(hasher.hexdigest())
    return pc.if_else(pieces.is_valid(), pa.array(digests, pa.string()), None)
