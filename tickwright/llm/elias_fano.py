"""Elias-Fano encoding: store n sorted integers up to u in about n * (2 + log2(u / n)) bits.

The low bits of each value are stored verbatim. Its high bits h set bit h + i of a bit vector,
where i is its index. A *select* query, which finds the i-th set bit, therefore recovers the value.
The position of every 256th set bit is sampled, so a select scans only a few dozen bytes.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

_SELECT_STEP = 256
# Header fields: value count, number of low bits per value, and bit vector size in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to a billion unsigned 64-bit integers."""

    length: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode sorted, non-negative ``values``."""
        values, length = values.astype(np.uint64), len(values)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs sorted values")
        width = max(0, (int(values[-1]) // length).bit_length() - 1) if length else 0
        low = _bits(values.astype("<u8").view(np.uint8)).reshape(length, 64)[:, :width]
        bit_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(
            length
        )
        high = np.zeros(bit_positions.max(initial=-1) + 1, np.uint8)
        high[bit_positions] = 1
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(length, width, *packed, bit_positions[::_SELECT_STEP].astype("<u4"))

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of ``to_bytes``, starting at the stream's current position."""
        length, width, n_high_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(stream.read((length * width + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(n_high_bytes), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-length // _SELECT_STEP)), "<u4")
        return cls(length, width, low, high, samples)

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and select samples."""
        header = struct.pack(_HEADER_FORMAT, self.length, self.width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.length:
            raise IndexError(f"No values {start} to {stop} among {self.length}")
        if start == stop:
            return np.empty(0, np.uint64)
        count, (byte_offset, bit_offset) = stop - start, divmod(start * self.width, 8)
        low_bits = _bits(self.low[byte_offset : (stop * self.width + 7) // 8])[
            bit_offset:
        ][: count * self.width]
        powers = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        high_parts = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        return (high_parts << np.uint64(self.width)) | (
            low_bits.reshape(count, self.width) @ powers
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        start_sample, skip = divmod(start, _SELECT_STEP)
        start_bit = int(self.samples[start_sample])
        end_sample = -(-stop // _SELECT_STEP)
        end_byte = (
            int(self.samples[end_sample]) // 8 + 1
            if end_sample < len(self.samples)
            else None
        )
        bit_positions = (
            np.flatnonzero(_bits(self.high[start_bit // 8 : end_byte])[start_bit % 8 :])
            + start_bit
        )
        return bit_positions[skip : skip + stop - start]


def _bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")
