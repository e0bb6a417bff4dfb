"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import (
    byte_spans,
    components,
    labelled,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    passage_dedup,
    quality_model,
    quality_rules,
    tokens,
    toxicity,
    vector_search,
)
from tickframe.llm.blocks import with_blocks
from tickframe.llm.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line_hash string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = ["the river runs past the old mill and turns its wheel all day long without rest or pay", "été où l'on danse"]


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages, nulls, blanks and a repeated row."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more", PHRASES[0] + " " + texts[2], texts[3] + "\n" + PHRASES[0]]
    texts += [None, "", " \n ", "one", "one", "a  b   c", "x" * 300, "x" * 400]
    found = [(i, text, "en", f"s{i % 4}" if i % 9 else None, None, "clash", "clash") for i, text in enumerate(texts)]
    return [*found, found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def earliest(texts, length):
    """For every run of ``length`` items, the smallest id whose text holds it."""
    first = {}
    for doc_id, items in sorted(texts):
        for i in range(len(items) - length + 1):
            first.setdefault(tuple(items[i : i + length]), doc_id)
    return first


def kept_items(doc_id, items, first, length):
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        if first[tuple(items[i : i + length])] < doc_id:
            gone[i : i + length] = [True] * length
    return [item for item, out in zip(items, gone, strict=True) if not out]


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_repeated_passages(spark, docs, rows, monkeypatch, block_bytes):
    blocks = passage_dedup.with_blocks
    monkeypatch.setattr(passage_dedup, "with_blocks", lambda frame: blocks(frame, block_bytes))
    monkeypatch.setattr(passage_dedup, "SAMPLED_DOCUMENTS", 1.0)
    monkeypatch.setattr(passage_dedup, "SAMPLED_SUFFIXES", 10)
    texts = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    first = earliest(texts, 13)
    expected = []
    for doc_id, own in texts:
        kept = kept_items(doc_id, own, first, 13)
        expected.append((doc_id, len(own), len(own) - len(kept), " ".join(kept)))
    found = passage_dedup.remove_repeated_passages(docs).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)
    assert passage_dedup.remove_repeated_passages(empty(spark)).count() == 0


def test_subtree_holds_the_depths_at_which_passages_part():
    paths = np.array([[2, 1, 1], [1, 5, 9], [1, 5, 7], [2, 1, 1], [1, 6, 0]], np.uint16)
    order, shared = passage_dedup.build_subtree(paths)
    assert order.tolist() == [2, 1, 4, 0, 3]
    assert shared.tolist() == [0, 2, 1, 0, 3]
    assert passage_dedup.deepest_nodes(paths).tolist() == [3, 1, 0, 3, 2]


def test_blocks_are_cut_by_bytes(spark):
    texts = [(i, "x" * (1000 if 40 <= i < 60 else 10)) for i in range(100)] + [(None, "y"), (5, None)]
    cut, _ = with_blocks(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), 2000)
    held = {}
    for row in cut.collect():
        held.setdefault(row.block, []).append((row.doc_id, len(row.text or "")))
    assert sum(map(len, held.values())) == 102
    assert max(sum(size for _, size in rows) for rows in held.values()) <= 3000
    ids = [sorted(i for i, _ in rows if i is not None) for _, rows in sorted(held.items())]
    assert [i for own in ids for i in own] == sorted([*range(100), 5])


def test_repeated_bytes_over_several_batches(spark, docs, rows, monkeypatch):
    blocks = byte_spans.with_blocks
    monkeypatch.setattr(byte_spans, "with_blocks", lambda frame: blocks(frame, 4000))
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    first = earliest(texts, 50)
    expected = sorted((i, len(own), bytes(kept_items(i, own, first, 50))) for i, own in texts)
    found = byte_spans.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected
    assert byte_spans.remove_repeated_bytes(empty(spark)).count() == 0


def test_suffix_array_family_keeps_few_arrays():
    family = byte_spans.ArrayFamily()
    for i in range(64):
        family.add(np.arange(10 * i, 10 * i + 10, dtype=np.uint64))
    assert len(family.arrays) <= 7
    assert family.holds(np.array([0, 639, 640], np.uint64)).tolist() == [True, True, False]


def test_near_duplicate_classes(spark, docs, rows):
    sets = []
    for row in rows:
        own = WORD.findall(row[1] or "")
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))})
    alike = [[a is not b and bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    names = [row[0] for row in rows]
    for _ in rows:
        names = [min([names[i], *(names[j] for j, tie in enumerate(alike[i]) if tie)]) for i in range(len(rows))]
    expected = sorted((row[0], names[i], sum(alike[i])) for i, row in enumerate(rows))
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted(map(tuple, found)) == expected
    assert near_duplicates.near_duplicate_classes(empty(spark)).count() == 0


def test_near_duplicates_meet_in_a_crowd_that_shares_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 50)
    draw = np.random.default_rng(4)
    tokens = draw.integers(0, 1 << 16, (300, near_duplicates.TOKENS)).repeat(2, axis=0)
    tokens[:, :36] = tokens[0, :36]
    tokens[1::2, 51:] = draw.integers(0, 1 << 16, (300, 13))
    sets = spark.createDataFrame([(i, own.astype("<u2").tobytes()) for i, own in enumerate(tokens)], "set_key long, tokens binary")
    found = {(min(r.a, r.b), max(r.a, r.b)) for r in near_duplicates.likely_edges(sets).collect()}
    assert found == {(i, i + 1) for i in range(0, 600, 2)}


def test_one_row_of_each_near_duplicate_class_stays(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (3, text("b")), (3, text("c")), (None, text("d"))]
    rows += [(None, text("e")), (None, text("e")), (None, text("b")), (4, None), (None, "")]
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 9, 10)]
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected)


def test_mix_takes_rows_without_an_id_and_repeated_ids(spark):
    rows = [(None if i % 2 else i // 4, f"{i} " + "word " * (20 + i % 9), "s") for i in range(400)]
    found = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in found) == sorted(text for _, text, _ in rows)


def test_token_ids_equal_the_public_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, packing.VOCABULARY_FILE), "rb") as file:
        ranks = file.read()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    texts = ["", " ", "  a", "a \n b\n \nc ", "it's don't  ", "a　 b", None, "a   x", "é «b» 12 345", "<|endoftext|> a", *PHRASES]
    for text, ids in zip(texts, tokens.encode_texts(pa.array(texts), ranks, 1), strict=True):
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_holds_every_token_once(spark, docs, rows):
    pieces = packing.pack_pieces(packing.token_pieces(docs, sequence_tokens=64), len(rows), 64, 40).collect()
    covered, filled = collections.Counter(), collections.defaultdict(list)
    for p in pieces:
        covered[p.doc_id] += p.length
        filled[p.sequence_id].append((p.offset, p.length))
    assert all(covered[p.doc_id] == p.doc_tokens * (2 if p.doc_id == 0 else 1) for p in pieces)
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(spark, empty(spark)).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    bins, offsets = packing.first_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_source_mix_meets_its_targets(spark):
    sizes = [(i, "abcd"[min(i % 8, 3)] if i % 50 else None, 20 + i % 90) for i in range(4000)]
    found = mixing.taken_copies(spark.createDataFrame(sizes, "doc_id long, source string, size long")).collect()
    taken, targets = collections.Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(size for _, _, size in sizes))
    assert all(taken[s] == pytest.approx(targets[s], rel=0.03) for s in targets)
    assert mixing.mix_documents(empty(spark)).count() == 0


def test_shared_lines_stay_once(spark):
    rows = [(i, f"own line {i}\nshared by all\n\nshared by nine" if i < 9 else f"own line {i}\n shared by all", f"s{i}") for i in range(12)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, source string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] == rows[0][1] and texts[3] == "own line 3\n\nshared by nine" and texts[11] == "own line 11" and texts[99] is None


def test_text_statistics_and_verdict(spark):
    good = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i} !!" for i in range(60))
    frame = spark.createDataFrame([(1, good), (2, junk), (3, "a b c a b c\n#\n#"), (4, None)], "doc_id long, text string")
    weights = quality_rules.cell_weights(frame, frame.where("doc_id = 1"))
    found = {r.doc_id: r for r in quality_rules.score_documents(frame, weights).collect()}
    assert found[1].kept and not found[2].kept and not found[2].base_failed
    assert (found[3].n_words, found[3].n_repeat_words, found[3].n_symbols, found[3].n_dup_lines) == (8, 6, 2, 1)
    assert found[4].n_words == 0 and found[4].base_failed


def test_every_document_labelled_good_is_trusted(spark, monkeypatch):
    given = []
    monkeypatch.setattr(quality_rules, "read_documents", lambda *_: spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    monkeypatch.setattr(quality_rules, "read_labels", lambda *_: spark.range(60_000).selectExpr("id AS doc_id", "1 AS quality"))
    monkeypatch.setattr(quality_rules, "cell_weights", lambda _, trusted: given.append(trusted.count()) or np.zeros(2 * quality_rules.CELLS))
    quality_rules.quality_rules_job(spark, "")
    assert given == [60_000]


def test_a_very_long_text_does_not_end_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(labelled, "TRAINING_BYTES", 5000)
    ids = spark.range(40).withColumnRenamed("id", "doc_id").where(~labelled.held_out(F.col("doc_id")))
    first = ids.orderBy(F.xxhash64("doc_id")).first().doc_id
    text = F.when(F.col("doc_id") == first, F.repeat(F.lit("x"), 6000)).otherwise("short")
    sample = labelled.training_sample(ids.select("doc_id", F.lit("en").alias("lang"), text.alias("text")), ids.selectExpr("doc_id", "doc_id % 2 AS toxic"), "toxic")
    assert sample["text"].to_pylist() == ["short"] * (ids.count() - 1)


def test_classifiers_on_unseen_texts():
    draw = random.Random(1)
    plain = [" ".join(draw.choice(["sun", "moon", "tree", "road", "house", "lake"]) for _ in range(40)) for _ in range(200)]
    marked = [text + " vile" if i % 2 else text for i, text in enumerate(plain)]
    labels = np.arange(200) % 2
    model = toxicity.train(pa.chunked_array([pa.array(marked[:150])]), labels[:150])
    assert ((model.score(pa.array([*marked[150:], None]))[:-1] >= 0.5) == labels[150:]).mean() >= 0.9
    noisy = [text.upper().replace(" ", "!! ") if i % 2 else text for i, text in enumerate(plain)]
    model = quality_model.train(pa.chunked_array([pa.array(noisy[:150])]), 1 - labels[:150])
    assert ((model.score(pa.array([*noisy[150:], ""]))[:-1] >= 0.5) == 1 - labels[150:]).mean() >= 0.9


def test_training_holds_its_table_once():
    # Invented texts.
    texts = pa.chunked_array([pa.array(["a good text", "a poor text", ""])])
    tracemalloc.start()
    quality_model.train(texts, np.array([1, 0, 0]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1.5 * 4 * quality_model.DIMENSIONS * quality_model.PAIR_ROWS


def test_components_compute_each_join_once_for_both_ends(spark, monkeypatch):
    plans = []

    def store(frame, name):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return materialize(frame, name)

    monkeypatch.setattr(components, "materialize", store)
    # A chain, a hub with equal edges, and an edge of a node with itself.
    pairs = [(i, i + 1) for i in range(1, 9)] + [(20, i) for i in (30, 31, 32, 30)] + [(25, 20), (40, 40)]
    found = components.connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert {tuple(row) for row in found.collect()} == {(i, 1) for i in range(2, 10)} | {(i, 20) for i in (25, 30, 31, 32)}
    # The first join feeds both the smallest neighbours and the second join.
    assert all(len(re.findall(r"Join \[", plan)) <= 3 for plan in plans)


def test_nearest_vectors_recall(spark):
    points = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    points[1000:1100] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    vectors = vector_search.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest(vector_search.build_index(vectors, 600), vectors.where("vec_id % 100 = 0"), 10).collect()
    hits = collections.defaultdict(set)
    for r in found:
        hits[r.query_id].add(r.vec_id)
    scores = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    right = sum(len(hits[q] & set(np.lexsort((np.arange(1500), -scores[q]))[:10].tolist())) for q in range(0, 1500, 100))
    assert len(hits) == 15 and right >= 0.9 * 150


def test_trusted_texts_are_found_by_a_small_map_of_ids(spark, monkeypatch):
    texts = spark.range(3000).selectExpr("id AS doc_id", "'a b' AS text").union(spark.sql("SELECT 7L, 'again'")).union(spark.sql("SELECT NULL, 'none'"))
    chosen = spark.range(0, 4000, 7).withColumnRenamed("id", "doc_id")
    for bits in (24, 16, 15):
        monkeypatch.setattr(quality_rules, "FILTER_BITS", bits)
        found = quality_rules.texts_of(texts, chosen)
        assert sorted(r.doc_id for r in found.collect()) == sorted([*range(0, 3000, 7), 7])
    assert quality_rules.texts_of(texts, chosen.where("false")).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; sources over their limit are set to it and the rest is shared again until none is over."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_ = [name for name in names if name not in full]
        shares = {name: left * weight[name] / sum(weight[n] for n in open_) for name in open_}
        over = {name: most * sizes[name] for name in open_ if shares[name] > most * sizes[name]}
        if not over:
            return full | shares
        full |= over


def test_small_sources_meet_their_targets_too(spark):
    draw = random.Random(8)
    names = ["", "a", "B", "é", None, *(f"s{i}" for i in range(9))]
    rows = [(i, draw.choice(names[: 3 + i % 12]), int(10 ** draw.uniform(0, 3.3))) for i in range(500)]
    rows += [(900, "tiny", 7), (901, "empty", 0), (902, "empty", 0)]
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in mixing.taken_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect():
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    expected = plain_targets(sizes)
    assert targets == pytest.approx(expected)
    assert targets["tiny"] == 21 and taken["tiny"] == 21 and taken["empty"] == 0
    assert all(abs(taken[name] - targets[name]) <= 0.03 * targets[name] for name in names)


def test_toxicity_is_calibrated_on_unseen_texts():
    labels = np.array([1] * 60 + [0] * 600)
    # Toxic texts score from 0.2 up, clean ones below, but for one.
    scores = np.concatenate([np.linspace(0.2, 0.9, 60), np.linspace(0.0, 0.15, 599), [0.95]])
    assert toxicity.dividing_score(scores, labels) == pytest.approx(0.2)
    assert toxicity.dividing_score(np.array([0.1, 0.9]), np.array([0, 1])) == 0.5
    model = toxicity.ToxicityModel(np.zeros((1, 1)), [], np.zeros(0), 0.0)
    toxicity.calibrate(model, scores, labels, ["de"] * 660)
    assert model.bias == pytest.approx(np.log(0.8 / 0.2)) and model.thresholds["de"] == pytest.approx(0.5)
    few = toxicity.ToxicityModel(np.zeros((1, 1)), [], np.zeros(0), 0.0)
    toxicity.calibrate(few, scores[40:], labels[40:], [None] * 620)
    assert few.thresholds == {}


def test_own_columns_named_like_inner_ones_come_back_unchanged(spark):
    names = ["row_key", "own", "copies", "place", "removed_places", "set_key", "step", "name", "change"]
    rows = [(i, f"w{i} " * 60 + "\nthe same line everywhere", f"s{i}", *(f"{name}{i}" for name in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{name} string' for name in names)}")
    for change in (line_dedup.drop_shared_lines, near_duplicates.drop_near_duplicates, mixing.mix_documents):
        found = change(docs)
        assert found.columns[: len(docs.columns)] == docs.columns
        kept = {tuple(r)[3:12] for r in found.collect()}
        assert kept and kept <= {row[3:] for row in rows}
    texts = corpus_pipeline.remove_shared_lines(spark, docs.withColumn("n_chars", F.lit(1)), "").collect()
    assert sum("the same line" in r.text for r in texts) == 1 and all(r.n_chars == len(r.text) for r in texts)
