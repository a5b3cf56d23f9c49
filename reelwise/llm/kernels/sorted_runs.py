"""Front coding and LCP-aware merging of sorted string runs (Bingmann et al., 2017, 2020).

A run is a sequence of `(lcp, string, payload)` records, where `lcp` is the length of the longest
common prefix (LCP) with the previous string. Both `string` and `payload` are bytes.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

Record = tuple[int, bytes, bytes]

_HEADER_BYTES = 4
_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 2**18

# Most strings differ within this many bytes. Any remaining bytes are compared as big integers.
_BYTEWISE = 6


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the longest common prefix length, assuming the first `known` bytes match."""
    end = min(len(a), len(b))
    for i in range(known, min(known + _BYTEWISE, end)):
        if a[i] != b[i]:
            return i
    rest = slice(known + _BYTEWISE, end)
    diff_bits = int.from_bytes(a[rest], "big") ^ int.from_bytes(b[rest], "big")
    return end - (diff_bits.bit_length() + 7) // 8


def train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary for `RunCodec`, or return empty bytes if samples are too few."""
    size = min(sum(map(len, samples)) // 4, _DICTIONARY_BYTES)
    try:
        zstd_dict = zstandard.train_dictionary(
            size, samples, k=256, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b""
    return zstd_dict.as_bytes()


class RunCodec:
    """Encodes and decodes sorted runs. With a `dictionary`, even short runs compress well."""

    def __init__(self, dictionary: bytes = b""):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        )
        self._decompressor = zstandard.ZstdDecompressor(zstd_dict)

    def front_code(self, strings: Sequence[bytes], payloads: Sequence[bytes]) -> bytes:
        """Compress a sorted run, omitting the prefix each string shares with its predecessor."""
        lcps = list(map(common_prefix, (b"", *strings), strings))
        tails = [string[lcp:] for string, lcp in zip(strings, lcps)]
        sizes = np.array([lcps, list(map(len, tails)), list(map(len, payloads))], "<u2")
        header = len(strings).to_bytes(_HEADER_BYTES, "little")
        return self._compressor.compress(
            b"".join((header, sizes.tobytes(), *tails, *payloads))
        )

    def decode(self, run: bytes) -> Iterator[Record]:
        """Decompress a front-coded run and yield its records."""
        body = self._decompressor.decompress(run)
        string = b""
        count = int.from_bytes(body[:_HEADER_BYTES], "little")
        sizes = np.frombuffer(body, "<u2", 3 * count, _HEADER_BYTES).reshape(3, count)
        tail_offset = _HEADER_BYTES + sizes.nbytes
        payload_offset = tail_offset + int(sizes[1].sum())
        for lcp, tail_size, payload_size in zip(*sizes.tolist()):
            string = string[:lcp] + body[tail_offset : tail_offset + tail_size]
            yield lcp, string, body[payload_offset : payload_offset + payload_size]
            tail_offset += tail_size
            payload_offset += payload_size


def merge(runs: Iterable[Iterator[Record]]) -> Iterator[Record]:
    """Merge sorted runs with an LCP-aware loser tree that never recompares a known prefix.

    Each node stores the run that lost there, and `lcps` holds each loser's LCP with the string
    that beat it. Along the previous winner's path, all LCPs are relative to that winner, as is
    the LCP of its successor. The longer LCP therefore wins without a string comparison, and ties
    are compared only from the end of the common prefix. An exhausted run has an LCP of -1.
    """
    runs, sentinel = list(runs), (-1, b"", b"")
    if not runs:
        return
    lcps, strings, payloads = map(list, zip(*(next(run, sentinel) for run in runs)))
    n_leaves, losers = len(runs), [None] * len(runs)

    def sift_up(winner: int) -> int | None:
        node = (winner + n_leaves) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                # During initialization, store the first run to reach a node until a second arrives.
                losers[node] = winner
                return None
            lcp = lcps[winner]
            if lcps[opponent] > lcp:
                losers[node], winner = winner, opponent
            elif lcps[opponent] == lcp >= 0:
                winner_string = strings[winner]
                opponent_string = strings[opponent]
                lcp = common_prefix(winner_string, opponent_string, lcp)
                if opponent_string[lcp : lcp + 1] < winner_string[lcp : lcp + 1]:
                    losers[node], winner = winner, opponent
                lcps[losers[node]] = lcp
            node >>= 1
        return winner

    *_, winner = map(sift_up, range(n_leaves))
    while lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        lcps[winner], strings[winner], payloads[winner] = next(runs[winner], sentinel)
        winner = sift_up(winner)
