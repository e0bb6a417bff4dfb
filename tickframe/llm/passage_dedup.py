"""Remove passages that repeat from earlier documents, with suffix trees divided by prefixes.

The tree over all suffixes of a corpus does not fit in any memory, so it is built
as many subtrees.  Each holds the suffixes between two dividing prefixes.  These
have different lengths: a frequent first word is divided further by the words after
it, so that every subtree fits in memory.

A subtree is held as its sorted leaves and the depth at which neighbours part.  Its
deep internal nodes are the passages that occur more than once.  The trees are cut
at the depth of the window.  A longer repeat goes on in the leaves of the suffixes
that follow, so its full extent shows where neighbouring windows join in the text.

Most suffixes are unique and would be lone leaves.  To keep them out of the shuffle,
a subtree first sees a short checksum of each suffix, and asks the blocks of
documents only for the words of those whose checksum occurs in several blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.batches import text_slices
from tickframe.llm.blocks import covered, in_id_order, repeats_earlier, with_blocks
from tickframe.llm.tables import read_documents
from tickframe.llm.text_arrays import TextBuffer, Words, find_words, hash_runs, hash_spans, runs_inside, text_buffer

WINDOW = 13
PREFIX_WORDS = 4
BLOCKS_PER_SUBTREE = 4
SAMPLED_DOCUMENTS = 0.02
SAMPLED_SUFFIXES = 1000


@dataclass
class Suffixes:
    """The suffixes of a block that have at least ``window`` words.

    ``at`` is the index of each one's first word and ``checksums`` covers its first
    ``window`` words.  ``symbols`` has 16 bits for every word of the block.
    """

    at: np.ndarray
    checksums: np.ndarray
    symbols: np.ndarray
    window: int

    def prefixes(self) -> np.ndarray:
        """The first words of each suffix as one number, so that ranges of numbers are ranges of prefixes."""
        out = np.zeros(len(self.at), dtype=np.uint64)
        for i in range(PREFIX_WORDS):
            out = (out << np.uint64(16)) | self.symbols[self.at + min(i, self.window - 1)]
        return out

    def paths(self, chosen: np.ndarray) -> np.ndarray:
        """The path from the root to each chosen leaf: a symbol for each word, then the checksum as two more."""
        words = self.symbols[self.at[chosen][:, None] + np.arange(self.window)]
        return np.hstack([words, self.checksums[chosen].astype("<u4").view("<u2").reshape(-1, 2)])


def find_suffixes(buffer: TextBuffer, words: Words, window: int) -> Suffixes:
    hashes = hash_spans(buffer, words.starts, words.ends)
    runs = hash_runs(hashes, window)
    at = np.flatnonzero(runs_inside(words.first, window, len(runs)))
    return Suffixes(at, runs[at].astype(np.uint32), (hashes >> np.uint64(48)).astype(np.uint16), window)


def build_subtree(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves in the order of their paths, and how many symbols each shares with the leaf before it."""
    count, width = paths.shape
    padded = np.zeros((count, -(-width // 4) * 4), dtype=">u2")
    padded[:, :width] = paths
    order = np.lexsort(padded.view(">u8").astype(np.uint64).T[::-1])
    leaves = paths[order]
    same = leaves[1:] == leaves[:-1]
    shared = np.where(same.all(axis=1), width, same.argmin(axis=1))
    return order, np.concatenate([[0], shared])[:count]


def deepest_nodes(paths: np.ndarray) -> np.ndarray:
    """For each leaf, the number of the node at full depth that it hangs from, in the order of the paths."""
    order, shared = build_subtree(paths)
    nodes = np.empty(len(paths), dtype=np.int64)
    nodes[order] = np.cumsum(shared < paths.shape[1]) - 1
    return nodes


def dividing_prefixes(docs: DataFrame, subtrees: int, window: int) -> np.ndarray:
    """Prefixes that divide the suffixes into subtrees of like size.

    Like the bounds of a range partitioning they come from a sample.  They set
    how even the subtrees are, not what is found.
    """

    def sampled(batches):
        for batch in text_slices(batches):
            buffer = text_buffer(batch["text"])
            found = find_suffixes(buffer, find_words(buffer), window).prefixes()[::SAMPLED_SUFFIXES]
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["prefixes"])

    if subtrees < 2:
        return np.zeros(0, np.uint64)
    rows = docs.select("text").sample(SAMPLED_DOCUMENTS, seed=7).mapInArrow(sampled, "prefixes binary").collect()
    found = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r.prefixes, np.uint64) for r in rows)]))
    return np.unique(found[np.arange(1, subtrees) * len(found) // subtrees]) if len(found) else found


def as_bits(marks: np.ndarray) -> bytes:
    return np.packbits(marks).tobytes()


def from_bits(value: pa.Scalar, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(value.as_buffer(), np.uint8), count=count).astype(bool)


def marks_by_subtree(rows: pa.Table, column: str, counts: np.ndarray) -> np.ndarray:
    """The marks that the subtrees set, in one row; subtree i has ``counts[i]`` of them, none set if it sent nothing."""
    marks = np.zeros(int(counts.sum()), dtype=bool)
    begins = np.cumsum(counts) - counts
    for subtree, bits in zip(rows["subtree"].to_pylist(), rows[column], strict=True):
        marks[begins[subtree] : begins[subtree] + counts[subtree]] = from_bits(bits, counts[subtree])
    return marks


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept words as ``text``, joined by single spaces.

    A word goes if it stands in ``window`` consecutive words that also occur in a
    document with a smaller id.  A null text has no words.  Documents without an
    id count as later than all others; equal ids, repeated rows included, never remove
    from each other.  A text of any length is worked on whole, in one task.
    """
    blocks, count = with_blocks(docs)
    bounds = dividing_prefixes(docs, count // BLOCKS_PER_SUBTREE, window)
    subtrees = len(bounds) + 1

    def distinct_checksums(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct checksums by subtree, each suffix's index among them, how often each occurs, and their number by subtree."""
        subtree = np.searchsorted(bounds, suffixes.prefixes(), side="right").astype(np.uint64)
        keys, index, times = np.unique(subtree << np.uint64(32) | suffixes.checksums, return_inverse=True, return_counts=True)
        return keys.astype(np.uint32), index, times, np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=subtrees)

    def grow(suffixes: Suffixes, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes that may repeat, their nodes, a leaf of each node that other blocks may have, and those nodes."""
        _, index, times, counts = distinct_checksums(suffixes)
        elsewhere = marks_by_subtree(answers, "elsewhere", counts)
        chosen = np.flatnonzero((elsewhere | (times > 1))[index])
        nodes = deepest_nodes(suffixes.paths(chosen))
        _, leaves = np.unique(nodes, return_index=True)
        asked = np.flatnonzero(elsewhere[index[chosen[leaves]]])
        return chosen, nodes, chosen[leaves[asked]], asked

    def leaves_by_subtree(suffixes: Suffixes, leaves: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(bounds, suffixes.prefixes()[leaves], side="right"), minlength=subtrees)

    def send_checksums(table: pa.Table) -> pa.Table:
        buffer = text_buffer(table["text"])
        checksums, _, _, counts = distinct_checksums(find_suffixes(buffer, find_words(buffer), window))
        parts = np.split(checksums, np.cumsum(counts)[:-1])
        rows = [(i, table["block"][0].as_py(), part.astype("<u4").tobytes()) for i, part in enumerate(parts) if len(part)]
        return pa.Table.from_pylist([dict(zip(CHECKSUMS.names, row, strict=True)) for row in rows], CHECKSUMS)

    def compare_checksums(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(value.as_buffer(), "<u4") for value in table["checksums"]]
        found, times = np.unique(np.concatenate(parts), return_counts=True)
        several = found[times > 1]
        bits = [as_bits(np.isin(part, several, assume_unique=True)) for part in parts]
        return pa.table({"subtree": table["subtree"], "block": table["block"], "elsewhere": pa.array(bits, pa.binary())})

    def send_leaves(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        if answers.num_rows == 0:
            return LEAVES.empty_table()
        buffer = text_buffer(table["text"])
        suffixes = find_suffixes(buffer, find_words(buffer), window)
        _, _, leaves, _ = grow(suffixes, answers)
        parts = np.split(suffixes.paths(leaves), np.cumsum(leaves_by_subtree(suffixes, leaves))[:-1])
        rows = [
            {"subtree": i, "block": key[0].as_py(), "elsewhere": bits, "paths": parts[i].astype("<u2").tobytes()}
            for i, bits in zip(answers["subtree"].to_pylist(), answers["elsewhere"].to_pylist(), strict=True)
        ]
        return pa.Table.from_pylist(rows, LEAVES)

    def find_repeats(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(value.as_buffer(), "<u2").reshape(-1, window + 2) for value in table["paths"]]
        sizes = [len(part) for part in parts]
        repeated = repeats_earlier(deepest_nodes(np.concatenate(parts)), np.repeat(np.arange(len(sizes)), sizes))
        bits = [as_bits(part) for part in np.split(repeated, np.cumsum(sizes)[:-1])]
        return table.drop_columns("paths").append_column("earlier", pa.array(bits, pa.binary()))

    def remove(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ranks = in_id_order(table)
        buffer = text_buffer(table["text"])
        words = find_words(buffer)
        suffixes = find_suffixes(buffer, words, window)
        chosen, nodes, leaves, asked = grow(suffixes, answers)
        earlier = np.zeros(len(nodes), dtype=bool)
        earlier[asked] = marks_by_subtree(answers, "earlier", leaves_by_subtree(suffixes, leaves))
        at = suffixes.at[chosen]
        gone = earlier[nodes] | repeats_earlier(nodes, ranks[words.text_index()[at]])
        removed = covered(at[gone], window, len(words.starts))
        totals = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "n_removed": pa.array(np.diff(totals[words.first]), pa.int64()),
                "text": pa.array(joined_words(buffer, words, ~removed), pa.string()),
            }
        )

    checksums = blocks.groupBy("block").applyInArrow(send_checksums, "subtree int, block int, checksums binary")
    answers = checksums.groupBy("subtree").applyInArrow(compare_checksums, "subtree int, block int, elsewhere binary")
    leaves = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        send_leaves, "subtree int, block int, elsewhere binary, paths binary"
    )
    repeats = leaves.groupBy("subtree").applyInArrow(find_repeats, "subtree int, block int, elsewhere binary, earlier binary")
    schema = "doc_id long, n_words long, n_removed long, text string"
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(remove, schema)


CHECKSUMS = pa.schema([("subtree", pa.int32()), ("block", pa.int32()), ("checksums", pa.binary())])
LEAVES = pa.schema([("subtree", pa.int32()), ("block", pa.int32()), ("elsewhere", pa.binary()), ("paths", pa.binary())])


def joined_words(buffer: TextBuffer, words: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words with one space between them."""
    starts, ends = words.starts[keep], words.ends[keep]
    data = buffer.data.copy()
    data[ends] = 0x20
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends + 1] -= 1
    flat = data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()
    lengths = np.where(keep, words.ends - words.starts + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(lengths)])[words.first].tolist()
    return [flat[i : max(i, j - 1)] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a checksum of the words that stay."""
    kept = remove_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
