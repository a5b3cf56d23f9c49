"""Elias-Fano encoding of sorted integers, with select support.

The low bits of each value are packed contiguously. The high part `h` sets bit `h + i` of a bit
vector, where `i` is the value's index. This uses less than `2 + log2(max / count)` bits per value.

Binary layout (little-endian): the count (32 bits) and the width of the low part (8 bits); the
position of every 256th set bit (32 bits each); the low bits; the bit vector.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing, non-negative integers of up to 64 bits."""
    values = values.astype(np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("Elias-Fano coding needs values in ascending order")
    width = max((int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0)
    low = values[:, None] >> np.arange(width, dtype=np.uint64) & 1
    set_bits = (values >> width).astype(np.int64) + np.arange(len(values))
    high = np.zeros(set_bits.max(initial=-1) + 1, bool)
    high[set_bits] = True
    parts = (
        set_bits[::_SAMPLE_INTERVAL].astype("<u4"),
        _pack_bits(low),
        _pack_bits(high),
    )
    return struct.pack(_HEADER_FORMAT, len(values), width) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """A random-access integer sequence that reads directly from the encoded bytes."""

    def __init__(self, encoded: bytes):
        self._count, self._width = struct.unpack_from(_HEADER_FORMAT, encoded)
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        sizes = 4 * -(-self._count // _SAMPLE_INTERVAL), -(
            -self._count * self._width // 8
        )
        samples, self._low, self._high = np.split(body, np.cumsum(sizes))
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, place: int) -> int:
        return int(self.select(place, place + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices `[start, stop)`, reading only the surrounding bits."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"No places {start} to {stop} among {self._count} values")
        start_sample, offset = divmod(start, _SAMPLE_INTERVAL)
        end_sample = -(-stop // _SAMPLE_INTERVAL)
        begin = int(self._samples[start_sample])
        end = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._high)
        )
        set_bits = (
            begin
            + np.flatnonzero(_unpack_bits(self._high, begin, end))[offset:][
                : stop - start
            ]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(self._low, start * self._width, stop * self._width)
        low = low.reshape(stop - start, self._width) << np.arange(
            self._width, dtype=np.uint64
        )
        return high << self._width | low.sum(axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(bool), bitorder="little")


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")
    return bits[begin % 8 :][: end - begin]
