"""Remove byte strings that repeat from earlier documents, with a growing family of suffix arrays.

Documents form batches of ascending ids.  A batch's suffixes are sorted into a
suffix array and scanned against the arrays of earlier batches for matches of
``length`` bytes; then it joins the family, where arrays of like size merge.  A
byte is looked at again only a logarithmic number of times.

The family is split by content, so that many tasks can work on it.  Every
``length`` bytes have one smallest hashed gram inside them, and equal strings
have the same one.  It names the part that a string belongs to.  Neighbouring
strings mostly share their gram and travel as one run of text.  Runs whose gram
occurs in a single batch cannot match another batch and stay where they are.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.blocks import covered, in_id_order, numbers, repeats_earlier, with_blocks
from tickframe.llm.tables import read_documents
from tickframe.llm.text_arrays import MIX_A, MIX_B, SHIFT, TextBuffer, gather_ranges, mix, text_buffer

LENGTH = 50
GRAM = 16
SLICE = 1 << 20


@dataclass
class Runs:
    """Rows of string starts that share a gram: first start, number of starts, hash of the gram."""

    starts: np.ndarray
    counts: np.ndarray
    grams: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(self.starts[mask], self.counts[mask], self.grams[mask])

    def places(self) -> np.ndarray:
        return gather_ranges(self.starts, self.counts)


def find_runs(buffer: TextBuffer, length: int) -> Runs:
    """The runs of all strings of ``length`` bytes that lie inside one text."""
    eights = buffer.eights()
    limit = int(buffer.ends[-1]) - length + 1 if len(buffer.ends) else 0
    span = length - GRAM + 1
    found = []
    for start in range(0, max(limit, 0), SLICE):
        stop = min(start + SLICE, limit)
        part = eights[start : stop + length - 8]
        grams = part[: stop - start + span - 1] * MIX_A ^ part[8 : stop - start + span + 7] * MIX_B
        grams = (grams ^ (grams >> SHIFT)) * MIX_A
        width = 1
        while 2 * width <= span:
            grams = np.minimum(grams[:-width], grams[width:])
            width *= 2
        if span > width:
            grams = np.minimum(grams[: width - span], grams[span - width :])
        inside = np.ones(stop - start, dtype=bool)
        for end in buffer.ends[np.searchsorted(buffer.ends, start) : np.searchsorted(buffer.ends, stop + length)]:
            inside[max(end - length + 1 - start, 0) : max(end + 1 - start, 0)] = False
        opens = np.ones(stop - start + 1, dtype=bool)
        opens[1:-1] = (grams[1:] != grams[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(opens)
        real = inside[edges[:-1]]
        found.append((edges[:-1][real] + start, np.diff(edges)[real], grams[edges[:-1][real]]))
    columns = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)])
    return Runs(*(np.concatenate(column) for column in columns))


def suffix_keys(buffer: TextBuffer, places: np.ndarray, length: int) -> np.ndarray:
    """The sort key of each suffix: a 64-bit hash of its first ``length`` bytes, so equal openings are neighbours."""
    eights = buffer.eights()
    keys = np.full(len(places), length, dtype=np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        keys = (keys ^ eights[places + offset]) * MIX_A
        keys ^= keys >> SHIFT
    return mix(keys)


@dataclass
class ArrayFamily:
    """Suffix arrays of falling size; each is at least twice as large as the next."""

    arrays: list[np.ndarray] = field(default_factory=list)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` some array holds."""
        found = np.zeros(len(keys), dtype=bool)
        for array in self.arrays:
            at = np.searchsorted(array, keys)
            found |= array[np.minimum(at, len(array) - 1)] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        while self.arrays and len(self.arrays[-1]) < 2 * len(keys):
            keys = np.sort(np.concatenate([self.arrays.pop(), keys]), kind="stable")
        if len(keys):
            self.arrays.append(keys)


def local_repeats(buffer: TextBuffer, runs: Runs, ranks: np.ndarray, length: int) -> tuple[np.ndarray, Runs]:
    """Starts of strings that an earlier text of the batch has too, and the runs that hold other strings."""
    text = np.searchsorted(buffer.starts, runs.starts, side="right") - 1
    order = np.argsort(runs.grams, kind="stable")
    grams = runs.grams[order]
    twin = np.zeros(len(grams) + 1, dtype=bool)
    twin[1:-1] = grams[1:] == grams[:-1]
    shared = np.zeros(len(grams), dtype=bool)
    shared[order] = twin[1:] | twin[:-1]
    own = runs.where(shared)
    places = own.places()
    repeated = repeats_earlier(suffix_keys(buffer, places, length), np.repeat(ranks[text[shared]], own.counts))
    fresh = np.ones(len(shared), dtype=bool)
    if len(own.starts):
        fresh[shared] = ~np.logical_and.reduceat(repeated, np.cumsum(own.counts) - own.counts)
    return places[repeated], runs.where(fresh)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes as ``kept``.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that
    also occurs in a document with a smaller id.  Matches stay inside one
    document; a null text is empty.  Documents without an id count as later than
    all others; equal ids never remove from each other.
    """
    batches, count = with_blocks(docs)

    def parts_of(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order by part, the parts that occur and where each begins."""
        part = ((grams >> np.uint64(40)) % np.uint64(count)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        return order, *np.unique(part[order], return_index=True)

    def list_grams(table: pa.Table) -> pa.Table:
        grams = np.unique(find_runs(text_buffer(table["text"]), length).grams)
        order, parts, begins = parts_of(grams)
        values = [own.tobytes() for own in np.split(grams[order], begins[1:])][: len(parts)]
        batch = pa.array([table["block"][0].as_py()] * len(parts), pa.int32())
        return pa.table({"part": pa.array(parts, pa.int32()), "block": batch, "grams": pa.array(values, pa.binary())})

    def shared_grams(table: pa.Table) -> pa.Table:
        sizes = [len(value.as_buffer()) // 8 for value in table["grams"]]
        grams = numbers(table["grams"], "<u8")
        found, times = np.unique(grams, return_counts=True)
        shared = np.isin(grams, found[times > 1])
        cuts = np.cumsum(sizes)[:-1]
        values = [own[mark].tobytes() for own, mark in zip(np.split(grams, cuts), np.split(shared, cuts), strict=True)]
        return pa.table({"block": table["block"], "grams": pa.array(values, pa.binary())})

    def send_runs(key, table: pa.Table, shared: pa.Table) -> pa.Table:
        if table.num_rows == 0:
            return SENT.empty_table()
        table, ranks = in_id_order(table)
        buffer = text_buffer(table["text"])
        _, runs = local_repeats(buffer, find_runs(buffer, length), ranks, length)
        runs = runs.where(np.isin(runs.grams, numbers(shared["grams"], "<u8")))
        order, parts, begins = parts_of(runs.grams)
        rows = []
        for part, own in zip(parts.tolist(), np.split(order, begins[1:]), strict=False):
            starts, counts = runs.starts[own], runs.counts[own]
            text = buffer.data[gather_ranges(starts, counts + length - 1)].tobytes()
            rows.append((part, table["block"][0].as_py(), starts.astype("<i8").tobytes(), counts.astype("<i4").tobytes(), text))
        return pa.Table.from_pylist([dict(zip(SENT.names, row, strict=True)) for row in rows], SENT)

    def scan_family(table: pa.Table) -> pa.Table:
        family, rows = ArrayFamily(), []
        for row in table.sort_by("block").to_batches(max_chunksize=1):
            starts = np.frombuffer(row["starts"][0].as_buffer(), "<i8")
            counts = np.frombuffer(row["counts"][0].as_buffer(), "<i4").astype(np.int64)
            buffer = text_buffer(row["text"])
            text_starts = np.cumsum(counts + length - 1) - (counts + length - 1)
            keys = suffix_keys(buffer, gather_ranges(text_starts, counts), length)
            array, inverse = np.unique(keys, return_inverse=True)
            repeated = gather_ranges(starts, counts)[family.holds(array)[inverse]]
            family.add(array)
            opens = np.flatnonzero(np.diff(repeated, prepend=-2) != 1)
            lengths = np.diff(np.append(opens, len(repeated)))
            rows.append({"block": row["block"][0].as_py(), "starts": repeated[opens].astype("<i8").tobytes(), "counts": lengths.astype("<i8").tobytes()})
        return pa.Table.from_pylist(rows, FOUND)

    def remove(key, table: pa.Table, found: pa.Table) -> pa.Table:
        table, ranks = in_id_order(table)
        buffer = text_buffer(table["text"])
        local, _ = local_repeats(buffer, find_runs(buffer, length), ranks, length)
        gone = covered(local, length, len(buffer.data))
        starts, counts = numbers(found["starts"], "<i8"), numbers(found["counts"], "<i8")
        for start, size in zip(starts.tolist(), counts.tolist(), strict=True):
            gone[start : start + size + length - 1] = True
        rows = []
        for doc_id, start, end in zip(table["doc_id"].to_pylist(), buffer.starts.tolist(), buffer.ends.tolist(), strict=True):
            own = gone[start:end]
            spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum())
            rows.append((doc_id, end - start, int(np.count_nonzero(own)), spans, buffer.data[start:end][~own].tobytes()))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), KEPT.types, strict=True)], schema=KEPT)

    grams = batches.groupBy("block").applyInArrow(list_grams, "part int, block int, grams binary")
    shared = grams.groupBy("part").applyInArrow(shared_grams, "block int, grams binary")
    sent = batches.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send_runs, "part int, block int, starts binary, counts binary, text binary"
    )
    found = sent.groupBy("part").applyInArrow(scan_family, "block int, starts binary, counts binary")
    return batches.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


SENT = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("starts", pa.binary()), ("counts", pa.binary()), ("text", pa.binary())])
FOUND = pa.schema([("block", pa.int32()), ("starts", pa.binary()), ("counts", pa.binary())])
KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, with a checksum of those that stay."""
    kept = remove_repeated_bytes(read_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
