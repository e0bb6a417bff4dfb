"""Exact top scores by inner product, one term at a time.

Rows are sparse vectors of whole numbers.  A shard of candidates is held as postings:
for each term, which candidates have it and with what weight.  A query walks through
its own terms only and scatters their weighted postings into an array with one score
per candidate.  A partial sort selects the shard's best, and the shards' answers are
merged.

Each block of queries meets each shard once, so the work is the product of the two
numbers of rows.  Sending a shard's row to a block costs little next to scoring it
for the thousands of queries there.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.llm.tables import read_embeddings

SCALE = 256
HIGHEST = 5
SHARD_ROWS = 8192
QUERY_ROWS = 2048
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_weights(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``weights``: each component times ``scale``, rounded down.

    Rows without an id, null vectors and those with a null or non-finite component are left out.
    """
    components = F.col("embedding").cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform(components, lambda x: F.floor(x * scale)).alias("weights")
    )


class SparseRows:
    """Non-zero weights of many rows in a row, with the term and the row of each."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        values = lists.flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        self.begins = np.concatenate([[0], np.cumsum(sizes)])
        terms = np.arange(len(values)) - np.repeat(self.begins[:-1], sizes)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        filled = values != 0
        self.terms, self.rows, self.weights = terms[filled], rows[filled], values[filled]

    def by_row(self, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each row's terms and weights."""
        cuts = np.searchsorted(self.rows, np.arange(1, count))
        return list(zip(np.split(self.terms, cuts), np.split(self.weights, cuts), strict=True))

    def postings(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each term, the rows that have it, ascending, and their weights."""
        order = np.argsort(self.terms, kind="stable")
        terms, cuts = np.unique(self.terms[order], return_index=True)
        parts = zip(np.split(self.rows[order], cuts[1:]), np.split(self.weights[order], cuts[1:]), strict=True)
        return dict(zip(terms.tolist(), parts, strict=False))


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, highest first, of equal ones the first places."""
    places = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = HIGHEST, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates, or all if fewer.

    Both tables have ``vec_id`` and ``weights``; other columns are ignored.  Equal
    scores go by the smaller id.  A query is not compared with rows of its own id.
    Candidates with one id are ranked one by one; of queries with one id, the least
    vector asks.  A shorter vector has zeros where others have more components.
    Scores must fit in 64 bits.
    """
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    shards = math.ceil(candidates.count() / shard_rows) or 1
    blocks = math.ceil(queries.count() / query_rows) or 1

    def part(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = candidates.select("vec_id", "weights", part(shards).alias("shard"), each(blocks).alias("block"))
    asked = queries.select("vec_id", "weights", each(shards).alias("shard"), part(blocks).alias("block"))

    def score(key, held: pa.Table, asked: pa.Table) -> pa.Table:
        if held.num_rows == 0 or asked.num_rows == 0:
            return FOUND.empty_table()
        held = held.sort_by("vec_id")
        ids, postings = held["vec_id"].to_numpy(), SparseRows(held["weights"]).postings()
        rows = []
        for query_id, (terms, weights) in zip(asked["vec_id"].to_pylist(), SparseRows(asked["weights"]).by_row(asked.num_rows), strict=True):
            scores = np.zeros(len(ids), np.int64)
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                if term in postings:
                    found, impacts = postings[term]
                    scores[found] += weight * impacts
            own = np.searchsorted(ids, [query_id, query_id + 1])
            others = np.concatenate([scores[: own[0]], scores[own[1] :]])
            best = highest(others, k)
            best_ids = ids[best + np.where(best >= own[0], own[1] - own[0], 0)]
            rows.append((np.full(len(best), query_id), best_ids, others[best]))
        return pa.table([np.concatenate(column) for column in zip(*rows, strict=True)], schema=FOUND)

    pairs = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = pairs.applyInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest scores of every fiftieth vector against all others."""
    vectors = whole_weights(read_embeddings(spark, folder))
    return top_scores(vectors.where("vec_id % 50 = 0"), vectors)
