"""Byte-level BPE token ids of whole texts, with each distinct word encoded once per batch.

The vocabulary's split pattern never joins a space to the text before it, so a
text can be cut before each space and the parts encoded alone.  Only around
runs of white space that hold a space does the cut change the ids; texts with
such runs are encoded whole.
"""

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken

from tickframe.llm.text_arrays import TextBuffer, gather_ranges, hash_spans, text_buffer

# The split pattern of the public byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r"\s \s")
CONTROL_OR_SPACE = np.arange(256) <= 0x20
# First bytes of the white space characters of Unicode in UTF-8.
MAY_OPEN_SPACE = CONTROL_OR_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}
        )
        self.opens_with_space = np.zeros(max(table.values()) + 1, dtype=bool)
        self.opens_with_space[[rank for token, rank in table.items() if token[:1] == b" "]] = True

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text).astype("<u4")

    def encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all byte spans in a row, and where each span's ids begin (with the end).

        Spans that open with a space and have no other white space at either
        side are encoded as one text: each token with a leading space opens the
        next span.
        """
        raw = data.tobytes()
        second, last = data[np.minimum(starts + 1, len(data) - 1)], data[ends - 1]
        plain = (data[starts] == 0x20) & (ends - starts > 1) & ~CONTROL_OR_SPACE[second] & ~CONTROL_OR_SPACE[last]
        for i in np.flatnonzero(plain & ((second >= 0x80) | (last >= 0x80))):
            part = raw[starts[i] + 1 : ends[i]].decode()
            plain[i] = not (part[0].isspace() or part[-1].isspace())
        spans = zip(starts[plain].tolist(), ends[plain].tolist(), strict=True)
        joined = self.encode(b"".join([raw[i:j] for i, j in spans]).decode())
        lengths = np.zeros(len(starts), dtype=np.int64)
        lengths[plain] = np.diff(np.append(np.flatnonzero(self.opens_with_space[joined]), len(joined)))
        alone = {i: self.encode(raw[starts[i] : ends[i]].decode()) for i in np.flatnonzero(~plain)}
        for i, ids in alone.items():
            lengths[i] = len(ids)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.empty(bounds[-1], dtype="<u4")
        ids[np.repeat(plain, lengths)] = joined
        for i, own in alone.items():
            ids[bounds[i] : bounds[i + 1]] = own
        return ids, bounds


@functools.lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def encode_texts(texts: pa.Array | pa.ChunkedArray, ranks: bytes, end_id: int) -> list[np.ndarray]:
    """The ids of each text, followed by ``end_id``."""
    vocab = vocabulary(ranks)
    buffer = text_buffer(texts)
    starts, ends = _cut_before_spaces(buffer)
    hashes = hash_spans(buffer, starts, ends)
    _, chosen, part = np.unique(hashes, return_index=True, return_inverse=True)
    ids, bounds = vocab.encode_parts(buffer.data, starts[chosen], ends[chosen])
    lengths = np.diff(bounds)[part]
    flat = ids[gather_ranges(bounds[part], lengths)]
    first = np.searchsorted(starts, np.append(buffer.starts, len(buffer.data)))
    at = np.concatenate([[0], np.cumsum(lengths)])[first]
    out = [np.append(flat[i:j], np.uint32(end_id)) for i, j in zip(at[:-1], at[1:], strict=True)]
    for i in _texts_with_space_runs(buffer):
        text = texts[int(i)].as_py()
        if SPACE_RUN.search(text):
            out[i] = np.append(vocab.encode(text), np.uint32(end_id))
    return out


def _texts_with_space_runs(buffer: TextBuffer) -> np.ndarray:
    """The texts that may match SPACE_RUN: bytes from 0x80 up may belong to a wider space."""
    spaces = np.flatnonzero(buffer.data[1:-1] == 0x20) + 1
    wide = CONTROL_OR_SPACE | (np.arange(256) >= 0x80)
    spaces = spaces[wide[buffer.data[spaces - 1]] & MAY_OPEN_SPACE[buffer.data[spaces + 1]]]
    return np.unique(np.searchsorted(buffer.starts, spaces, side="right") - 1)


def _cut_before_spaces(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Spans that begin at each text's start and at each space, empty ones left out."""
    limit = buffer.ends[-1] if len(buffer.ends) else 0
    opens = buffer.data[: limit + 1] == 0x20
    opens[buffer.starts] = True
    starts = np.flatnonzero(opens)
    text = np.searchsorted(buffer.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], limit), buffer.ends[text])
    return starts[ends > starts], ends[ends > starts]
