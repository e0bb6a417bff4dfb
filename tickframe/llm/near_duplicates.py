"""Find near duplicates by a similarity join along chosen paths.

Documents are sets of five-word shingles, joined where their Jaccard similarity
is 0.8 or more.  A set is summarised by the smallest shingle under each of many
hash functions; these are its tokens.  A run starts with all sets in one node and
splits each node on a few sampled tokens, where a set follows every sampled token
that it holds.  Similar sets share tokens, so they meet again in a small node,
where all are compared.  Each run finds a pair with a fixed chance, and runs are
repeated until the chance to miss one is below one in a thousand.

A node is crowded if very many documents are near copies or share a passage.  The
sets of a crowded node are compared in pairs of blocks, so any two still meet.
Splitting it on more samples would not save work: every sampled token of the
shared passage keeps the crowd together, once for each repeat that the chance to
find a pair needs.

What the join finds ties sets into groups.  Inside each group all sets are then
compared exactly, block by block, which gives the links and the final classes.
Equal sets are joined first and compared once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.batches import text_slices
from tickframe.llm.blocks import numbers
from tickframe.llm.components import connected_components
from tickframe.llm.scratch import materialize, with_row_keys
from tickframe.llm.tables import read_documents
from tickframe.llm.text_arrays import MIX_A, MIX_B, find_words, hash_runs, hash_spans, mix, runs_inside, text_buffer

SHINGLE_WORDS = 5
TOKENS = 64
LEVELS = 2
RUNS = 12
# A node splits on each token with this chance: at similarity 0.8, one shared token on average.
TOKEN_CHANCE = 1 / (0.8 * TOKENS)
CROWDED = 1000
# Tokens agree in at least this share for almost all pairs that are similar enough.
LIKELY = 0.6
BLOCK_SETS = 400
TASK_ROWS = 50_000


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in order.  A text of fewer than five words is one shingle, an empty one none."""
    buffer = text_buffer(texts)
    words = find_words(buffer)
    hashes = hash_spans(buffer, words.starts, words.ends)
    runs = hash_runs(hashes, SHINGLE_WORDS)
    inside = runs_inside(words.first, SHINGLE_WORDS, len(runs))
    found = []
    for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = runs[i:j][inside[i:j]] if j - i >= SHINGLE_WORDS else hash_runs(hashes[i:j], max(j - i, 1))
        found.append(np.unique(own))
    return found


def set_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, 16 bits of its smallest shingle under each hash function."""
    flat = np.concatenate(sets)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    tokens = np.empty((len(sets), TOKENS), dtype="<u2")
    for i in range(TOKENS):
        factor = mix(np.array([2 * i + 1], np.uint64))[0] | np.uint64(1)
        ranked = ((flat ^ (flat >> np.uint64(31))) * factor) >> np.uint64(16)
        tokens[:, i] = mix(np.minimum.reduceat(ranked, begins)) >> np.uint64(48)
    return tokens


def summarise(docs: DataFrame) -> DataFrame:
    """One row per document: its id, its ``row_key``, a key of its shingle set, and its tokens; null for no words."""

    def rows(batches):
        for batch in text_slices(batches, size=2 << 20):
            sets = shingle_sets(batch["text"])
            full = [i for i, own in enumerate(sets) if len(own)]
            keys, tokens = [None] * len(sets), [None] * len(sets)
            if full:
                table = set_tokens([sets[i] for i in full])
                for i, own in zip(full, table, strict=True):
                    keys[i] = int(mix(np.array([mix(sets[i]).sum() + np.uint64(len(sets[i]))]))[0].astype(np.int64))
                    tokens[i] = own.tobytes()
            columns = [batch["doc_id"], batch["row_key"], pa.array(keys, pa.int64()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "set_key", "tokens"])

    return docs.select("doc_id", "text", "row_key").mapInArrow(rows, "doc_id long, row_key long, set_key long, tokens binary")


def split_nodes(rows: DataFrame, runs: int) -> DataFrame:
    """Send each ``set_key`` with ``tokens`` from one common node down ``LEVELS`` levels, ``runs`` times."""

    def descend(batches):
        salts = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * MIX_A)
        limit = np.uint64(int(TOKEN_CHANCE * 2**64))
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), "<u2").reshape(-1, TOKENS).astype(np.uint64)
            origin = np.zeros(len(tokens), np.uint64)
            for run in range(runs):
                at, node = np.arange(len(origin)), mix(origin ^ np.uint64((run + 1) * 0x51ED270B))
                for _ in range(LEVELS):
                    parent, token = np.nonzero(mix(node[:, None] ^ salts) < limit)
                    at = at[parent]
                    node = mix(node[parent] ^ mix((token.astype(np.uint64) << np.uint64(16) | tokens[at, token]) * MIX_B))
                keys = batch["set_key"].take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(node.astype(np.int64)), keys], ["node", "set_key"])

    return rows.select("set_key", "tokens").mapInArrow(descend, "node long, set_key long")


def shared_nodes(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows whose node holds two or more sets, with the node's size.  Only these get their tokens back."""
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(nodes.join(sizes, "node").join(sets.select("set_key", "tokens"), "set_key"), "nodes")


def groups_of(alike: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric matrix is tied to."""
    labels = np.arange(len(alike))
    while True:
        lower = np.minimum(labels, np.where(alike, labels, len(labels)).min(axis=1))
        lower = lower[lower]
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def paired_blocks(nodes: DataFrame) -> DataFrame:
    """Leaves of bounded size for crowded nodes: any two sets of a node share a leaf.

    Runs find the same crowd again and again.  Nodes with the same smallest set
    are therefore taken as one crowd, in which a set stands once.
    """
    names = nodes.groupBy("node").agg(F.min("set_key").alias("crowd"))
    crowds = nodes.join(names, "node").groupBy("crowd", "set_key").agg(F.min("tokens").alias("tokens"))
    crowds = materialize(crowds, "crowds")
    sizes = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / CROWDED).alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = crowds.join(sizes, "crowd").withColumn("block", block).withColumn("other", other)
    leaf = F.xxhash64("crowd", F.least("block", "other"), F.greatest("block", "other"))
    return pairs.select(leaf.alias("leaf"), "set_key", "tokens")


def likely_edges(sets: DataFrame) -> DataFrame:
    """Edges that tie together the sets which the join finds alike."""
    found = shared_nodes(split_nodes(sets, RUNS), sets)
    leaves = found.where(F.col("size") <= CROWDED).select(F.col("node").alias("leaf"), "set_key", "tokens")
    leaves = leaves.unionByName(paired_blocks(found.where(F.col("size") > CROWDED)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("leaf")
        keys = table["set_key"].to_numpy()
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), "<u2").reshape(-1, TOKENS)
        begins = np.flatnonzero(np.diff(table["leaf"].to_numpy(), prepend=np.nan) != 0)
        pairs = []
        for i, j in zip(begins.tolist(), np.append(begins[1:], len(keys)).tolist(), strict=True):
            if j - i > 1:
                own = tokens[i:j]
                agree = sum((own[:, None, k] == own[None, :, k]).astype(np.uint8) for k in range(TOKENS))
                leader = groups_of(agree >= LIKELY * TOKENS)
                pairs.append((keys[i:j], keys[i:j][leader]))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (keys[:0], keys[:0])
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return _dealt(leaves, "leaf", leaves.count()).applyInArrow(compare, "a long, b long")


def _dealt(rows: DataFrame, key: str, count: int, task_rows: int = TASK_ROWS):
    """Rows grouped so that a task gets many small groups of ``key`` at once."""
    return rows.groupBy(F.pmod(F.xxhash64(key), F.lit(max(1, math.ceil(count / task_rows)))).alias("deal"))


def exact_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compare all sets of each group: ``set_key``, ``links`` to documents of other sets, and a ``leader`` it is tied to.

    ``members`` has ``row_key``, ``set_key``, ``copies`` and ``component``.
    Large groups are compared in pairs of blocks, so a set has a row for each.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
    # The members grow with the corpus, so they are never broadcast, whatever their size today.
    texts = docs.select("text", "row_key").join(members.hint("merge"), "row_key")
    names = ["component", "block", "blocks", "set_key", "copies"]

    def shingles(batches):
        for batch in text_slices(batches):
            sets = pa.array([own.tobytes() for own in shingle_sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), sets], [*names, "shingles"])

    types = "component long, block long, blocks long, set_key long, copies long, shingles binary"
    sets = texts.select("text", *names).mapInArrow(shingles, types)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).withColumn(
        "pair", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pair", "ascending"), ("set_key", "ascending")])
        pair, keys = table["pair"].to_numpy(), table["set_key"].to_numpy()
        first = np.ones(len(keys), dtype=bool)
        first[1:] = (pair[1:] != pair[:-1]) | (keys[1:] != keys[:-1])
        table = table.filter(pa.array(first))
        pair, keys = pair[first], keys[first]
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        begins = np.flatnonzero(np.diff(pair, prepend=np.nan) != 0)
        links, leaders = np.zeros(len(keys), np.int64), keys.copy()
        for i, j in zip(begins.tolist(), np.append(begins[1:], len(keys)).tolist(), strict=True):
            alike = similar(table["shingles"].slice(i, j - i))
            if block[i:j].min() != block[i:j].max():
                alike &= block[i:j, None] != block[None, i:j]
            np.fill_diagonal(alike, False)
            links[i:j] = alike @ copies[i:j]
            leaders[i:j] = keys[i:j][groups_of(alike)]
        return pa.table({"set_key": keys, "leader": leaders, "links": links})

    rows = members.agg(F.sum("blocks")).first()[0] or 0
    return _dealt(pairs, "pair", rows, 2000).applyInArrow(compare, "set_key long, leader long, links long")


def similar(sets: pa.ChunkedArray) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least 0.8."""
    sizes = np.array([len(own.as_buffer()) // 8 for own in sets])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(numbers(sets, "<u8"), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    names = np.cumsum(times > 1) - 1
    owner, column = owner[shared], names[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((len(sizes), 4096), np.float32)
        holds[owner[i:j], column[i:j] - start] = 1
        common += holds @ holds.T
    return 9 * common >= 4 * (sizes[:, None] + sizes[None, :])


def classified_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The summaries of ``docs``, which have a ``row_key``, and their distinct sets with ``class_key`` and ``n_links``.

    ``first`` of a set is its row with the smallest id, in a form that sorts rows without an id last.
    """
    rows = materialize(summarise(docs), "summaries")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    sets = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.count("*").alias("copies"), F.min(first).alias("first"), F.min(F.struct("row_key", "tokens")).alias("row")
    )
    sets = materialize(sets.select("set_key", "copies", "first", "row.*"), "sets")
    groups = connected_components(likely_edges(sets))
    groups = groups.union(groups.select(F.col("component").alias("node"), "component").distinct())
    members = groups.withColumnRenamed("node", "set_key").join(sets.select("set_key", "row_key", "copies"), "set_key")
    links = materialize(exact_links(docs, materialize(members, "members")), "links")
    classes = connected_components(links.select(F.col("set_key").alias("a"), F.col("leader").alias("b")))
    counts = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    sets = (
        sets.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
        .join(counts, "set_key", "left")
        .select("set_key", "first", F.coalesce("component", "set_key").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return rows, sets


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document.

    Documents are in one class if a chain of links joins them; the class is named
    by its smallest id.  ``n_links`` counts the other documents that are alike
    enough.  A text without words links to nothing and is its own class.
    """
    rows, sets = classified_sets(docs.withColumn("row_key", F.xxhash64("doc_id", "text")))
    names = sets.groupBy("class_key").agg(F.min("first.doc_id").alias("class_id"))
    found = rows.select("doc_id", "set_key").join(sets.join(names, "class_key"), "set_key", "left")
    class_id = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return found.select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Exactly one row of each class of near duplicates, that with the smallest id.

    Rows count one by one, whether their ids are missing, repeated or unique.  A
    row without an id stays only if none of its class has one.  A text without
    words is like no other and stays.
    """
    docs_by_row = with_row_keys(docs)
    rows, sets = classified_sets(docs_by_row.select("own.doc_id", "own.text", "row_key"))
    kept = sets.groupBy("class_key").agg(F.min("first").alias("first")).select("first.row_key")
    kept = kept.union(rows.where("set_key IS NULL").select("row_key"))
    return docs_by_row.join(kept, "row_key", "left_semi").select("own.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_documents(spark, folder))
