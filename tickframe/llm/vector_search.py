"""Nearest neighbours by inner product, with a navigable small-world graph per shard.

Vectors are dealt at random to shards of bounded size.  A shard's graph has
layers: all vectors below, a sixteenth of them in the next layer, and so on.  The
nodes are numbered so that a layer holds the first ones, which leaves one flat
array of neighbours per layer.  A search starts at the top and narrows in from
layer to layer.  Every shard answers every query, and the answers are merged.

Equal vectors are one node with several ids.  To let vectors of any norm serve as
neighbours, each gets one more component that brings all to the same norm; this
leaves the inner products with queries as they are.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.llm.scratch import materialize
from tickframe.llm.tables import read_embeddings

SHARD_VECTORS = 8192
LAYER_STEP = 16
LINKS = 16
WIDTH = 32
BUILD_BEAM = 64
SEARCH_BEAM = 128
EXPANDED = 4
BATCH = 512
QUERY_BLOCK = 4096
NEAREST = 20


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """For each query, the up to ``beam`` best nodes met on the way from its entry nodes, best first, then -1."""
    rows = np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), len(links) + 1), dtype=bool)
    ids = np.full((len(queries), beam), -1)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), dtype=bool)
    found = entries
    while True:
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[met[rows, found]] = -1
        met[rows, found] = True
        met[:, -1] = False
        near = np.einsum("qd,qkd->qk", queries, vectors[found])
        near[found < 0] = -np.inf
        ids, scores = np.concatenate([ids, found], axis=1), np.concatenate([scores, near], axis=1)
        open_ = np.concatenate([open_, found >= 0], axis=1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        ids, scores, open_ = ids[rows, best], scores[rows, best], open_[rows, best]
        if not open_.any():
            return ids
        # The open nodes come in order of score; the first few of each query are expanded together.
        turn = open_ & (np.cumsum(open_, axis=1) <= EXPANDED)
        place = np.argsort(~turn, axis=1, kind="stable")[:, :EXPANDED]
        chosen = np.where(turn[rows, place], ids[rows, place], -1)
        open_ &= ~turn
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1)


def diverse(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Of each node's candidates, the nearest ones that are nearer to it than to those already chosen."""
    near = np.einsum("qd,qkd->qk", vectors[nodes], vectors[candidates])
    near[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
    chosen = np.full((len(nodes), LINKS), -1)
    rows = np.arange(len(nodes))
    ranked = near.copy()
    for link in range(LINKS):
        best = ranked.argmax(axis=1)
        real = ranked[rows, best] > -np.inf
        chosen[real, link] = candidates[rows, best][real]
        between = np.einsum("qd,qkd->qk", vectors[candidates[rows, best]], vectors[candidates])
        ranked[(between > near) & real[:, None]] = -np.inf
        ranked[rows, best] = -np.inf
    return chosen


def link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Add each node to its neighbours' lists; full lists keep their nearest nodes."""
    target, source = links[nodes].ravel(), np.repeat(nodes, links.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    touched = np.unique(target)
    old = links[touched]
    owner = np.concatenate([np.repeat(touched, links.shape[1])[old.ravel() >= 0], target])
    other = np.concatenate([old.ravel()[old.ravel() >= 0], source])
    owner, other = np.unique(np.stack([owner, other]), axis=1)
    near = np.einsum("kd,kd->k", vectors[owner], vectors[other])
    order = np.lexsort((-near, owner))
    owner, other = owner[order], other[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    fits = place < links.shape[1]
    links[touched] = -1
    links[owner[fits], place[fits]] = other[fits]


def enter(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Descend through the upper layers, given from the top; returns entry nodes for the next one."""
    entries = np.zeros((len(queries), 1), dtype=np.int64)
    for links in layers:
        entries = beam_search(vectors, links, queries, entries, 8)
    return entries


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbour arrays of all layers, from the top; ``vectors`` ends with a row of zeros for node -1."""
    sizes = [len(vectors) - 1]
    while sizes[-1] > 4 * LAYER_STEP:
        sizes.append(sizes[-1] // LAYER_STEP)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, WIDTH), -1)
        start = 0
        while start < size:
            nodes = np.arange(start, min(start + min(BATCH, max(start, 4 * LAYER_STEP)), size))
            candidates = np.broadcast_to(nodes, (len(nodes), len(nodes)))
            near = vectors[nodes] @ vectors[nodes].T
            np.fill_diagonal(near, -np.inf)
            candidates = nodes[np.argsort(-near, axis=1)[:, :BUILD_BEAM]]
            if start:
                entries = enter(vectors, layers, vectors[nodes])
                candidates = np.concatenate([candidates, beam_search(vectors, links, vectors[nodes], entries, BUILD_BEAM)], axis=1)
            links[nodes, :LINKS] = diverse(vectors, nodes, candidates)
            link_back(vectors, links, nodes)
            start = nodes[-1] + 1
        layers.append(links)
    return layers


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose vector is complete, finite and not zero, as doubles."""
    components = F.col("embedding")
    whole = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole & F.exists(components, lambda x: x != 0)).select(
        "vec_id", components.cast("array<double>").alias("embedding")
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: its distinct vectors, their ids and the graph's layers as flat arrays.

    Vectors of different lengths go to different shards.
    """
    shards = math.ceil(vectors.count() / shard_vectors) or 1

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        distinct, node = np.unique(matrix(table["embedding"]), axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(distinct))
        distinct, node = distinct[order], np.argsort(order)[node.ravel()]
        norms = (distinct**2).sum(axis=1)
        level = np.column_stack([distinct, np.sqrt(norms.max() - norms)])
        layers = build_layers(np.vstack([level, np.zeros(level.shape[1])]).astype(np.float32))
        by_node = np.argsort(node, kind="stable")
        row = {
            "size": table["size"][0].as_py(),
            "shard": table["shard"][0].as_py(),
            "vectors": distinct.tobytes(),
            "ids": table["vec_id"].to_numpy()[by_node].tobytes(),
            "begins": np.searchsorted(node[by_node], np.arange(len(distinct) + 1)).astype("<i8").tobytes(),
            "layers": [links.astype("<i4").tobytes() for links in layers],
        }
        return pa.Table.from_pylist([row], INDEX)

    dealt = vectors.select("*", F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    types = "size int, shard int, vectors binary, ids binary, begins binary, layers array<binary>"
    return materialize(dealt.groupBy("size", "shard").applyInArrow(build, types), "vector-index")


INDEX = pa.schema(
    [("size", pa.int32()), ("shard", pa.int32()), ("vectors", pa.binary()), ("ids", pa.binary()), ("begins", pa.binary()), ("layers", pa.list_(pa.binary()))]
)


def nearest(index: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest vectors of each query except those with its own id: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    blocks = math.ceil(queries.count() / QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    sized = queries.select(F.size("embedding").alias("length"), "vec_id", "embedding", block.alias("asked_block"))
    places = index.select(F.col("size").alias("length"), F.col("shard").alias("asked_shard"))
    asked = sized.join(places, "length")
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(key, shard: pa.Table, asked: pa.Table) -> pa.Table:
        if shard.num_rows == 0 or asked.num_rows == 0:
            return FOUND.empty_table()
        own = {name: shard[name][0] for name in shard.column_names}
        ids, begins = np.frombuffer(own["ids"].as_py(), "<i8"), np.frombuffer(own["begins"].as_py(), "<i8")
        vectors = np.frombuffer(own["vectors"].as_py(), "<f8").reshape(len(begins) - 1, -1)
        layers = [np.frombuffer(links, "<i4").reshape(-1, WIDTH) for links in own["layers"].as_py()]
        level = np.zeros((len(vectors) + 1, vectors.shape[1] + 1), np.float32)
        level[:-1, :-1] = vectors
        query_ids, wanted = asked["vec_id"].to_numpy(), matrix(asked["embedding"])
        rows = []
        for start in range(0, len(wanted), BATCH):
            part = wanted[start : start + BATCH]
            rough = np.column_stack([part, np.zeros(len(part))]).astype(np.float32)
            found = beam_search(level, layers[-1], rough, enter(level, layers[:-1], rough), max(SEARCH_BEAM, 2 * k))
            for query_id, query, nodes in zip(query_ids[start : start + BATCH].tolist(), part, found, strict=True):
                nodes = nodes[nodes >= 0]
                # Of equal vectors the smallest ids come first, so k and one for the query itself are enough.
                sizes = np.minimum(begins[nodes + 1] - begins[nodes], k + 1)
                scores = np.repeat((vectors[nodes] * query).sum(axis=1), sizes)
                at = np.repeat(begins[nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                others = ids[at] != query_id
                own_ids, scores = ids[at][others], scores[others]
                best = np.lexsort((own_ids, -scores))[:k]
                rows.append((np.full(len(best), query_id), own_ids[best], scores[best]))
        return pa.table([np.concatenate(column) for column in zip(*rows, strict=True)], schema=FOUND)

    pairs = shards.groupBy("size", "shard", "block").cogroup(asked.groupBy("length", "asked_shard", "asked_block"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = usable(read_embeddings(spark, folder))
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"))
