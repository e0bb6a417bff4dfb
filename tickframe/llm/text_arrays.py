"""Texts as flat numpy arrays: the words of a whole batch are found and hashed at once.

A batch of texts is held as one byte buffer with a line feed after each text.
Words are the runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

PADDING = 64
WORD_SPACE = np.zeros(256, dtype=bool)
WORD_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ord("A") : ord("Z") + 1] += 32
PLAIN[np.frombuffer(string.punctuation.encode(), np.uint8)] = 0x20
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(32)


@dataclass
class TextBuffer:
    """``data`` ends with zero bytes, so that eight bytes can be read at any position."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def eights(self) -> np.ndarray:
        """At each position, the eight bytes that begin there as one number."""
        return np.ndarray((len(self.data) - 8,), dtype="<u8", buffer=self.data, strides=(1,))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """One buffer over all texts; a null text counts as empty."""
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1].astype(np.int64)
    data = np.frombuffer(b"\n".join([*parts, b"\0" * PADDING]), dtype=np.uint8)
    return TextBuffer(data, starts, starts + lengths)


@dataclass
class Words:
    """Byte spans of the words in order, and ``first[i]``: the index of text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int64), np.diff(self.first))


def plain_letters(buffer: TextBuffer) -> TextBuffer:
    """The same texts with ASCII letters in lower case and ASCII punctuation as spaces."""
    return TextBuffer(PLAIN[buffer.data], buffer.starts, buffer.ends)


def find_words(buffer: TextBuffer) -> Words:
    size = len(buffer.data) - PADDING
    space = np.ones(size + 2, dtype=bool)
    np.take(WORD_SPACE, buffer.data[:size], out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(starts, ends, np.append(np.searchsorted(starts, buffer.starts), len(starts)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> SHIFT)) * MIX_A
    values = (values ^ (values >> SHIFT)) * MIX_B
    return values ^ (values >> SHIFT)


def hash_spans(buffer: TextBuffer, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    eights = buffer.eights()
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + MIX_B)
    long = lengths > PADDING
    active = np.flatnonzero(~long)
    offset = 0
    while len(active):
        left = np.minimum(lengths[active] - offset, 8)
        mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left) * 8).astype(np.uint64)
        piece = eights[starts[active] + offset] & mask
        hashes[active] = mix(hashes[active] ^ (piece * MIX_A))
        offset += 8
        active = active[lengths[active] > offset]
    raw = memoryview(buffer.data)
    for i in np.flatnonzero(long):
        hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i] : ends[i]])
    return hashes


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive hashes, runs across texts included."""
    count = max(len(hashes) - length + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out = out * MIX_A + hashes[i : i + count]
        out ^= out >> np.uint64(29)
    return mix(out)


def runs_inside(first: np.ndarray, length: int, count: int) -> np.ndarray:
    """For each of ``count`` run starts, whether the run ends inside the text it starts in."""
    inside = np.ones(count, dtype=bool)
    for back in range(1, length):
        crossing = first[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < count)]] = False
    return inside


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)
