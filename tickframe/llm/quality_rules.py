"""Quality rules: plain text statistics, then likeness to trusted documents.

Words and pairs of words are hashed into a fixed number of cells.  Two
multinomials over the cells are counted, one over trusted documents and one over
the whole corpus.  A document's score is the mean log ratio of the two over its
n-grams, and documents below a fixed threshold are rejected.  All of it runs as
built-in column expressions.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickframe.llm.columns import let, words
from tickframe.llm.tables import read_documents, read_labels

CELLS = 1 << 14
MIN_SCORE = -0.2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TOKEN = r"\p{Punct}+|[^\s\p{Punct}]+"
PLACE_BITS = 26
# A bit map of 2**24 hashed ids, in pages of 2**15 bits.
FILTER_BITS, PAGE_BITS = 24, 15


def repeated_words(parts: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    Each window is one number: its hash above its place.  Sorted, equal windows
    are neighbours, and neighbours with one hash are compared word by word.
    """
    mask = (1 << PLACE_BITS) - 1

    def same(left: Column, right: Column) -> Column:
        i, j = left.bitwiseAND(mask).cast("int"), right.bitwiseAND(mask).cast("int")
        equal = F.shiftright(left, PLACE_BITS) == F.shiftright(right, PLACE_BITS)
        return equal & (parts[i] == parts[j]) & (parts[i + 1] == parts[j + 1]) & (parts[i + 2] == parts[j + 2])

    def window(i: Column) -> Column:
        return F.shiftleft(F.xxhash64(parts[i], parts[i + 1], parts[i + 2]), PLACE_BITS).bitwiseOR(i.cast("long"))

    def covered(windows: Column) -> Column:
        last = F.size(windows) - 1
        twice = F.filter(
            windows, lambda x, i: ((i > 0) & same(x, F.get(windows, i - 1))) | ((i < last) & same(x, F.get(windows, i + 1)))
        )
        places = F.transform(twice, lambda x: x.bitwiseAND(mask))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(parts) - 3), window))
    return F.when(F.size(parts) < 3, 0).otherwise(let(windows, covered))


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over one text; all are zero for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        words(text),
        lambda parts: F.struct(
            F.size(parts).cast("long").alias("n_words"),
            F.length(F.array_join(parts, "")).cast("long").alias("word_chars"),
            repeated_words(parts).cast("long").alias("n_repeat_words"),
        ),
    )
    return {
        "of_words": of_words,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long")),
    }


def ngram_cells(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per token with the cell of the token, and that of it and its successor; one null row for a text without tokens."""
    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), F.lit(0))
    pairs = let(tokens, lambda own: F.arrays_zip(own.alias("a"), F.slice(own, 2, F.size(own)).alias("b")))
    rows = docs.select(*keep, F.explode_outer(pairs).alias("pair"))
    one = F.when(F.col("pair").isNotNull(), F.pmod(F.xxhash64("pair.a"), F.lit(CELLS)))
    two = F.when(F.col("pair").isNotNull(), F.pmod(F.xxhash64("pair.a", "pair.b"), F.lit(CELLS)) + CELLS)
    return rows.select(*keep, one.cast("int").alias("one"), two.cast("int").alias("two"))


def texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among the distinct ids of ``chosen``.

    A bit map of hashed ids first leaves out most of the others, so that few texts are
    shuffled for the join.  Its size is fixed, whatever the number of ids.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    page, bit = F.shiftright(place, PAGE_BITS), place.bitwiseAND((1 << PAGE_BITS) - 1)
    pages = chosen.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    powers = F.array(*(F.lit(1 << i) for i in range(8)))
    marked = byte.bitwiseAND(powers[bit.bitwiseAND(7).cast("int")]) != 0
    likely = docs.withColumn("page", page).join(F.broadcast(pages), "page").where(marked).select(*docs.columns)
    # An inner join: a semi join would be moved below the filter and shuffle every text.
    return likely.join(chosen.select("doc_id").hint("merge"), "doc_id")


def cell_counts(docs: DataFrame) -> np.ndarray:
    """How often each cell occurs in the documents, plus one."""
    cells = ngram_cells(docs).select(F.explode(F.array("one", "two")).alias("cell")).where("cell IS NOT NULL")
    found = cells.groupBy("cell").agg(F.count("*").alias("times")).toPandas()
    counts = np.ones(2 * CELLS)
    counts[found["cell"].to_numpy(dtype=int)] += found["times"].to_numpy(dtype=float)
    return counts


def cell_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each cell, the log of its share among trusted documents over its share in the corpus.

    ``trusted`` holds distinct ids of any number of documents.  One is added to each
    count, so a cell that trusted documents lack keeps a finite weight.
    """
    target, raw = cell_counts(texts_of(docs, trusted)), cell_counts(docs)
    return np.log(target / target.sum() / (raw / raw.sum()))


def score_documents(docs: DataFrame, weights: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: ``doc_id``, the text statistics, ``score``, ``base_failed`` and ``kept``.

    A text without tokens scores zero.  ``base_failed`` marks texts under
    ``MIN_WORDS`` words and those made mostly of repeated windows.
    """
    table = F.split(F.lit(",".join(f"{w:.9g}" for w in weights)), ",").cast("array<double>")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", *(c.alias(n) for n, c in text_statistics(F.col("text")).items())
    )
    keys = ["row", "doc_id", "of_words", "n_symbols", "n_dup_lines"]
    of_pair = F.get(table, F.col("one")) + F.get(table, F.col("two"))
    scores = ngram_cells(rows, *keys).groupBy(*keys).agg((F.sum(of_pair) / (2 * F.count("one"))).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        scores.select("doc_id", "of_words.*", "n_symbols", "n_dup_lines", F.coalesce("score", F.lit(0.0)).alias("score"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents that are labelled as good."""
    return labels.where("quality = 1").select("doc_id").distinct()


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    weights = cell_weights(docs, trusted_documents(read_labels(spark, folder)))
    return score_documents(docs, weights).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
