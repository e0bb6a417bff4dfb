"""Rank documents for short texts by the terms they share, skipping what cannot win.

The score of a document is a sum of impacts, one for each term of the item that it
holds.  Documents are indexed in shards: for every term that some item asks for, the
shard's documents that hold it, in order.

The search keeps the best documents found so far for each item.  The lowest of them
sets a bar, and an upper bound on the terms' joint impact tells which terms can lift a
document over it on their own.  Only documents with such a term are scored, and a
whole shard is passed over if there is none.  The sum of the terms' own maxima is a
loose bound, as no document has all of them at once.  So common terms are taken in
pairs: a shard's list of the documents that hold both gives the highest impact that
the two have together, and the bounds of an item's pairs add up to a tighter one.

Items are searched in blocks of bounded size, so what a task holds of them is bounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.llm.batches import text_slices
from tickframe.llm.scratch import materialize
from tickframe.llm.tables import read_benchmark, read_documents
from tickframe.llm.text_arrays import TextBuffer, Words, find_words, hash_spans, text_buffer

HIGHEST = 10
ITEM_BYTES = 4 << 20
# Terms are runs of ASCII letters and digits and of all other characters; capital letters count as small ones.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[ord("A") : ord("Z") + 1] += 32
TERM_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20
# A term's impact: its weight times 10**9 tf / (1000 tf + 8 m), where m is 10 for a short text and 100 for one of mean length.
LENGTH_FLOOR, LENGTH_SHARE = 10, 90
INDEX = "ids binary, lengths binary, holders binary, places binary, times binary, documents long, terms long, held_by array<int>"


def term_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, Words]:
    """The hash of every term of the texts, and the terms' spans."""
    buffer = text_buffer(texts)
    buffer = TextBuffer(TERM_BYTES[buffer.data], buffer.starts, buffer.ends)
    terms = find_words(buffer)
    return hash_spans(buffer, terms.starts, terms.ends), terms


@dataclass
class Items:
    """A block of items: their ids, all their terms as sorted hashes, and each item's terms as places there."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def item_blocks(items: DataFrame, block_bytes: int = ITEM_BYTES) -> Iterator[Items]:
    """The items in blocks of about ``block_bytes`` of text.  Rows with one id are one item with the terms of all."""
    texts: dict = {}
    size = 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if size > block_bytes and row.item_id not in texts:
            yield _block(texts)
            texts, size = {}, 0
        text = row.text or ""
        texts[row.item_id] = f"{texts.get(row.item_id, '')}\n{text}"
        size += len(text)
    if texts:
        yield _block(texts)


def _block(texts: dict) -> Items:
    hashes, terms = term_hashes(pa.array(texts.values(), pa.large_string()))
    vocabulary = np.unique(hashes)
    own = np.split(np.searchsorted(vocabulary, hashes), terms.first[1:-1])
    return Items(list(texts), vocabulary, [np.unique(part) for part in own])


def index_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per shard: its documents with a term, and for each term of ``vocabulary`` which of them hold it how often."""

    def index(batches):
        for batch in text_slices(batches):
            hashes, terms = term_hashes(batch["text"])
            lengths = np.diff(terms.first)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            asked = vocabulary[place] == hashes
            pairs, times = np.unique(place[asked] * len(lengths) + terms.text_index()[asked], return_counts=True)
            term, text = np.divmod(pairs, max(len(lengths), 1))
            found, held_by = np.unique(term, return_counts=True)
            counts = np.zeros(len(vocabulary), np.int32)
            counts[found] = held_by
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "ids": batch["doc_id"].to_numpy().astype("<i8").tobytes(),
                        "lengths": lengths.astype("<i8").tobytes(),
                        "holders": text.astype("<i4").tobytes(),
                        "places": found.astype("<i4").tobytes(),
                        "times": times.astype("<i4").tobytes(),
                        "documents": int(np.count_nonzero(lengths)),
                        "terms": int(lengths.sum()),
                        "held_by": counts,
                    }
                ],
                INDEX_ARROW,
            )

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(index, INDEX)


INDEX_ARROW = pa.schema(
    [*((name, pa.binary()) for name in ("ids", "lengths", "holders", "places", "times")), ("documents", pa.int64()), ("terms", pa.int64()), ("held_by", pa.list_(pa.int32()))]
)


@dataclass
class Scoring:
    """What the whole corpus says: documents with a term, number of terms, and each vocabulary term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, times: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        level = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // max(self.terms, 1)
        return weights * (1_000_000_000 * times // (1000 * times + 8 * level))


def corpus_scoring(index: DataFrame, size: int) -> Scoring:
    """Sum up the shards.  A rare term weighs more than a common one."""
    totals = index.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    documents = totals.documents or 0
    held = index.select(F.posexplode("held_by").alias("place", "n")).where("n > 0").groupBy("place").agg(F.sum("n").alias("n"))
    holders = np.zeros(size, np.int64)
    for row in held.collect():
        holders[row.place] = row.n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    return Scoring(documents, totals.terms or 0, np.array(weights, np.int64))


class Shard:
    """The postings of one shard with their impacts, and the bounds of single terms and of pairs."""

    def __init__(self, row: dict, scoring: Scoring):
        self.ids = np.frombuffer(row["ids"], "<i8")
        held_by = np.asarray(row["held_by"], np.int64)
        begins = np.concatenate([[0], np.cumsum(held_by)])
        holders, times = np.frombuffer(row["holders"], "<i4"), np.frombuffer(row["times"], "<i4").astype(np.int64)
        lengths = np.frombuffer(row["lengths"], "<i8")[holders]
        impacts = scoring.impacts(times, lengths, np.repeat(scoring.weights, held_by))
        places = np.frombuffer(row["places"], "<i4").tolist()
        self.postings = {place: (holders[begins[place] : begins[place + 1]], impacts[begins[place] : begins[place + 1]]) for place in places}
        self.highest = {place: int(own[1].max()) for place, own in self.postings.items()}
        self.pairs: dict[tuple[int, int], int] = {}

    def join_pairs(self, pairs: dict[int, list[int]]) -> None:
        """List the documents that hold both terms of each pair, and keep the highest impact that a pair can have."""
        impact = np.zeros(len(self.ids), np.int64)
        for one, others in pairs.items():
            if one not in self.postings:
                continue
            holders, impacts = self.postings[one]
            impact[holders] = impacts
            for other in others:
                if other in self.postings:
                    found, added = self.postings[other]
                    both = impact[found] > 0
                    joint = int((impact[found[both]] + added[both]).max(initial=0))
                    self.pairs[one, other] = max(joint, self.highest[one], self.highest[other])
            impact[holders] = 0

    def groups(self, order: list[int]) -> list[tuple[int, list[int]]]:
        """Upper bounds of an item's terms, lowest first: neighbours in ``order`` are bounded as a pair."""
        found = []
        for i in range(0, len(order), 2):
            own = [place for place in order[i : i + 2] if place in self.postings]
            if own:
                found.append((self.pairs.get(tuple(own), sum(self.highest[place] for place in own)), own))
        return sorted(found)

    def search(self, order: list[int], bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that reach ``bar``."""
        groups = self.groups(order)
        bounds = np.cumsum([bound for bound, _ in groups])
        # Documents that hold only terms of the first groups stay under the bar.
        weak = int(np.searchsorted(bounds, bar))
        scores = np.zeros(len(self.ids), np.int64)
        for _, places in groups[weak:]:
            for place in places:
                holders, impacts = self.postings[place]
                scores[holders] += impacts
        left = np.flatnonzero(scores)
        for i in range(weak - 1, -1, -1):
            left = left[scores[left] + bounds[i] >= bar]
            if not len(left):
                break
            for place in groups[i][1]:
                holders, impacts = self.postings[place]
                at = np.minimum(np.searchsorted(holders, left), len(holders) - 1)
                scores[left] += np.where(holders[at] == left, impacts[at], 0)
        left = left[scores[left] >= bar]
        return self.ids[left], scores[left]


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = HIGHEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of each item with a score above 0.

    Equal scores go by the smaller ``doc_id``.  Null and empty texts have no terms
    and are never found; documents without an id take no part, also in the counts.
    Repeated rows are documents of their own.  Items with one id, null included, are
    one item with the terms of all its rows.  Texts of any length are read whole.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    nothing = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    blocks = (block for block in item_blocks(items) if len(block.vocabulary))
    return reduce(DataFrame.unionByName, (_rank_block(docs, block, k, kind) for block in blocks), nothing)


def _rank_block(docs: DataFrame, items: Items, k: int, kind: str) -> DataFrame:
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {kind}")
    index = materialize(index_terms(docs, items.vocabulary), "term-index")
    scoring = corpus_scoring(index, len(items.vocabulary))
    # From the lightest term up, so that the commonest terms form the same pairs in most items.
    orders = [own[np.lexsort((own, scoring.weights[own]))].tolist() for own in items.terms]
    pairs: dict[int, list[int]] = {}
    for one, other in sorted({tuple(order[i : i + 2]) for order in orders for i in range(0, len(order) - 1, 2)}):
        pairs.setdefault(one, []).append(other)

    def search(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(orders)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, scoring)
                shard.join_pairs(pairs)
                for item, order in enumerate(orders):
                    ids, scores = best[item]
                    found = shard.search(order, int(scores[-1]) if len(scores) == k else 1)
                    ids, scores = np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]])
                    first = np.lexsort((ids, -scores))[:k]
                    best[item] = ids[first], scores[first]
        item = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
        columns = [item, *(np.concatenate(column) for column in zip(*best, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["item", "doc_id", "score"])

    found = index.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(read_documents(spark, folder), read_benchmark(spark, folder))
