"""Mix the sources of a corpus to target shares by systematic sampling.

Every document of a source is expected equally often: the source's target over
its size.  The expected copies are summed in order of the documents' sizes, one random
offset per source is added, and a document is taken once for each whole number that
the sum passes while it is added.  The draw misses the target by less than the largest
document.  That is much for a small source, so a few documents of falling size are then
taken once more or once less to make up for it.

The running sum is kept in two steps, over small cells of documents and inside
each cell, so no task holds a whole source.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.llm.columns import word_count
from tickframe.llm.scratch import materialize, with_row_keys
from tickframe.llm.tables import read_documents

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents of a source fall into cells by size, in steps of a ninth, and by hash.
SIZE_STEPS = 8
CELL_PARTS = 128


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_rank``, ``source_size`` and ``target``.

    Sources in code point order, null last, take the weights in turn.  The
    targets share the size of the whole corpus by weight.  None exceeds ``most``
    times its source; what that leaves over is shared among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * most
    sources = sources.withColumn("source_rank", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") - 1) % len(weights) + 1)
    )
    # In order of limit per unit of weight, a source is full if its fair part of what the full ones before it left exceeds its limit.
    fullest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    sources = sources.withColumn("unit", left / F.sum("weight").over(onward))
    full = limit <= F.col("unit") * F.col("weight")
    unit = F.max(F.when(~full, F.col("unit"))).over(Window.partitionBy())
    return sources.select(
        "source", "source_rank", "source_size", F.when(full, limit).otherwise(unit * F.col("weight")).cast("double").alias("target")
    )


def taken_copies(sized: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    Further columns order rows of equal size and id.
    No document is taken more than ``most`` times.  Reruns agree; equal rows may
    change places among themselves.  A source without words has no copies.
    """
    offset = F.pmod(F.xxhash64("source_rank", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    drawn = F.least(F.floor(offset + rate * F.col("place")) - F.floor(offset + rate * (F.col("place") - 1)), F.lit(most))
    rows = materialize(_placed(sized, seed, weights, most).withColumn("copies", drawn), "places")
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return rows.join(_changes(rows, most), ["source_rank", "place"], "left").select(
        *sized.columns, "source_size", "target", copies.alias("copies")
    )


def _changes(rows: DataFrame, most: int) -> DataFrame:
    """Which documents to take once more or once less, as ``change``, so that their source meets its target.

    Each step of sizes offers one document.  Going down from the largest, every
    one that fits into what is still missing (or too much) is chosen.
    """
    offer = F.struct("size", "place")
    steps = rows.where("size > 0").groupBy("source_rank", "step").agg(
        F.max("target").alias("target"),
        F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.min(F.when(F.col("copies") < most, offer)).alias("more"),
        F.min(F.when(F.col("copies") > 0, offer)).alias("less"),
    )
    missing = F.max("target") - F.sum("taken")
    sources = steps.groupBy("source_rank").agg(
        missing.alias("missing"), F.when(missing > 0, F.collect_list("more")).otherwise(F.collect_list("less")).alias("offers")
    )

    def choose(so_far, offer):
        fits = offer["size"] <= so_far["left"]
        chosen = F.struct((so_far["left"] - offer["size"]).alias("left"), F.array_append(so_far["places"], offer["place"]).alias("places"))
        return F.when(fits, chosen).otherwise(so_far)

    start = F.struct(F.abs("missing").alias("left"), F.array().cast("array<bigint>").alias("places"))
    chosen = F.aggregate(F.sort_array("offers", asc=False), start, choose)["places"]
    return sources.select("source_rank", F.signum("missing").cast("long").alias("change"), F.explode(chosen).alias("place"))


def _placed(sized: DataFrame, seed: int, weights: tuple[int, ...], most: int) -> DataFrame:
    """Each row with its source's figures, its ``step`` of sizes and its ``place`` in the source's order of sizes."""
    cell = ["name", "step", "part"]
    order = ["size", "doc_id", *(name for name in sized.columns if name not in ("size", "doc_id", "source"))]
    rows = sized.withColumns(
        {
            # A name that is never null, to join by.
            "name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "step": F.floor(F.log2(F.col("size") + 1) * SIZE_STEPS),
            "part": F.pmod(F.xxhash64(*sized.columns, F.lit(seed)), F.lit(CELL_PARTS)),
        }
    )
    cells = rows.groupBy(*cell).agg(F.first("source").alias("source"), F.count("*").alias("cell_rows"), F.sum("size").alias("size"))
    cells = materialize(cells, "cells")
    targets = source_targets(cells, weights, most).withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("name").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*cell, F.coalesce(F.sum("cell_rows").over(earlier), F.lit(0)).alias("before")).join(targets, "name")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*cell).orderBy(*order))
    return rows.join(cells, cell).withColumn("place", place).drop("name", "part", "before")


def sized_documents(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Every row is drawn for itself, also if its id is missing or repeated.  The
    hash of its text stands in for a missing id.
    """
    rows = with_row_keys(docs)
    text_key = F.xxhash64("own.text")
    sized = rows.select(
        F.coalesce("own.doc_id", text_key).alias("doc_id"), "own.source", word_count(F.col("own.text")).alias("size"), text_key.alias("text_key"), "row_key"
    )
    copies = taken_copies(materialize(sized, "sizes"), seed).where("copies > 0").select("row_key", "copies")
    repeated = rows.join(copies, "row_key").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("own.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    taken = taken_copies(sized_documents(read_documents(spark, folder)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
