"""Exact search, lexical search and fill-in-the-middle against brute-force versions, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from tickframe.llm import exact_search, fill_in_middle, lexical_search

SCHEMA = "doc_id long, text string, form string, n string, score string, vec_id string"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Random texts in two alphabets with nulls, blanks, marks, a very long text and a repeated row."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcABé漢") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", "  ", "\n", ", "]) for _ in range(draw.randint(1, 90))) for _ in range(150)]
    texts += [None, "", " \n ", " a", "one", "one", "a<P>b", "x <M", "> <S", "<", "é" * 70, " ".join(vocabulary * 3000)]
    found = [(i, text, "clash", "clash", "clash", "clash") for i, text in enumerate(texts)]
    return [*found, found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def moved(doc_id, text):
    """One document's form, cuts and rearranged text, by the rule as it is stated."""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 50:
        return (doc_id, len(tokens), "plain", None, None, text)
    first, last = sorted([one % (len(tokens) + 1), two % (len(tokens) + 1)])
    prefix, middle, suffix = "".join(tokens[:first]), "".join(tokens[first:last]), "".join(tokens[last:])
    name, start = ("spm", f"<S>{suffix}<P>{prefix}") if order % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}")
    return (doc_id, len(tokens), name, len(prefix), len(middle), f"{start}<M>{middle}")


def test_middles_move_and_come_back(spark, docs, rows):
    found = fill_in_middle.fill_in_middle(docs)
    expected = collections.Counter(moved(row[0], row[1] or "") for row in rows)
    assert {name for _, _, name, *_ in expected} == {"plain", "spm", "psm"}
    assert collections.Counter(map(tuple, found.collect())) == expected
    back = fill_in_middle.restore_texts(found)
    assert collections.Counter((r.doc_id, r.text) for r in back.collect()) == collections.Counter((row[0], row[1] or "") for row in rows)
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs.where("false"))).count() == 0


def test_every_text_moves_if_none_is_to_stay_plain(spark):
    texts = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "d")], "doc_id long, text string")
    found = fill_in_middle.fill_in_middle(texts, plain_percent=0, suffix_first_percent=0)
    assert {r.form for r in found.collect()} == {"psm"}
    assert sorted(r.text for r in fill_in_middle.restore_texts(found).collect()) == ["a b c", "a b c", "d"]


def test_top_scores_over_several_shards(spark):
    draw = np.random.default_rng(1)
    weights = draw.integers(-3, 4, (400, 12))
    weights[draw.random(weights.shape) < 0.6] = 0
    weights[300:] = weights[7]
    vectors = spark.createDataFrame([(i, own.tolist()) for i, own in enumerate(weights)], "vec_id long, weights array<bigint>")
    found = exact_search.top_scores(vectors.where("vec_id % 20 = 0"), vectors, 7, shard_rows=90, query_rows=6)
    scores = weights @ weights.T
    expected = []
    for query in range(0, 400, 20):
        others = [i for i in np.lexsort((np.arange(400), -scores[query])) if i != query][:7]
        expected += [(query, rank, i, scores[query, i]) for rank, i in enumerate(others, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_vectors_take_no_part_in_top_scores(spark):
    rows = [(0, [0.5, -0.001]), (1, [0.25, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf")] * 2), (None, [1.0, 1.0]), (1, [0.25, 1.0])]
    vectors = exact_search.whole_weights(spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, rank string"))
    assert {(r.vec_id, *r.weights) for r in vectors.collect()} == {(0, 128, -1), (1, 64, 256), (2, 0, 0)}
    found = sorted(map(tuple, exact_search.top_scores(vectors, vectors).collect()))
    near, far = 128 * 64 - 256, 0
    assert found == [(0, 1, 1, near), (0, 2, 1, near), (0, 3, 2, far), (1, 1, 0, near), (1, 2, 2, far), (2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 1, 0)]
    assert exact_search.top_scores(vectors, vectors.where("false")).count() == 0
    assert exact_search.top_scores(vectors.where("false"), vectors).count() == 0


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def ranking(rows, items, k):
    """Every document scored for every item."""
    counted = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in rows]
    documents, total = sum(1 for _, own in counted if own), sum(sum(own.values()) for _, own in counted)
    found = []
    for item_id, text in items:
        weights = {}
        for term in set(terms_of(text)):
            held_by = sum(term in own for _, own in counted)
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by + 1)))
        scored = []
        for doc_id, own in counted:
            level = 10 + 90 * sum(own.values()) * documents // total
            score = sum(weight * (10**9 * own[term] // (1000 * own[term] + 8 * level)) for term, weight in weights.items())
            scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scored if s[0])[:k], 1)]
    return sorted(found)


def test_ranked_documents_over_several_shards(spark, rows, monkeypatch):
    slices = lexical_search.text_slices
    monkeypatch.setattr(lexical_search, "text_slices", lambda batches: slices(batches, size=900))
    texts = [row[:2] for row in rows if not row[1] or len(row[1]) < 10_000]
    items = [(i, texts[i][1][:80]) for i in range(12)] + [(12, None), (13, "unheard of!"), (14, " , ")]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in texts], "doc_id long, text string, item_id string, rank string").coalesce(2)
    asked = spark.createDataFrame([(*row, "clash") for row in items], "item_id long, text string, doc_id string")
    assert sorted(map(tuple, lexical_search.ranked_documents(docs, asked, 4).collect())) == ranking(texts, items, 4)
    assert lexical_search.ranked_documents(docs, asked.where("false")).count() == 0
    assert lexical_search.ranked_documents(docs.where("false"), asked).count() == 0


def test_items_fall_into_blocks_and_equal_ids_into_one(spark):
    items = spark.createDataFrame([(1, "a b"), (2, "c"), (1, "b d"), (3, "e")], "item_id long, text string")
    blocks = list(lexical_search.item_blocks(items, block_bytes=5))
    assert [block.ids for block in blocks] == [[1], [2, 3]]
    assert [len(own) for block in blocks for own in block.terms] == [3, 1, 1]


def test_pairs_bound_lower_than_their_terms_do():
    # Four documents: two hold the first term, three the second; the highest impacts of both fall on different documents.
    row = {"ids": np.arange(4, dtype="<i8").tobytes(), "lengths": np.full(4, 9, "<i8").tobytes(), "held_by": [2, 3]}
    row |= {"holders": np.array([0, 1, 1, 2, 3], "<i4").tobytes(), "places": np.array([0, 1], "<i4").tobytes(), "times": np.array([9, 1, 1, 9, 1], "<i4").tobytes()}
    shard = lexical_search.Shard(row, lexical_search.Scoring(4, 36, np.array([10, 10])))
    single = shard.groups([0, 1])[0][0]
    shard.join_pairs({0: [1]})
    paired = shard.groups([0, 1])[0][0]
    scores = shard.search([0, 1], 1)[1]
    assert max(scores) == paired < single == sum(shard.highest.values())
    assert len(shard.search([0, 1], paired + 1)[0]) == 0
