"""Remove lines that many sites share.

A HyperLogLog sketch per line estimates on how many sites the line stands.
Sketches of parts of the corpus merge as the lines are aggregated, so a very
common line costs no more than a rare one.  Lines whose estimate lies near the
threshold are counted exactly.  Of a shared line, the copy in the document with
the smallest id stays.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.columns import let
from tickframe.llm.scratch import materialize
from tickframe.llm.tables import read_documents

MIN_SITES = 10
SKETCH_BITS = 10
# Four standard errors of a sketch with 2**10 registers.
MARGIN = 0.13


def site_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """One row per line with a word: the document's key, the line's place and hash, and its site."""
    lines = docs.select(
        "doc_id", F.col(site).alias("site"), F.xxhash64("doc_id", "text").alias("row_key"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    line = F.trim("line")
    return lines.where(line.rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "site", "row_key", "place", F.xxhash64(line).alias("line_hash"))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes of lines on at least ``min_sites`` sites, with the smallest document id; a null site is none."""
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc")
    )
    spread = materialize(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = spread.where(~sure).select("line_hash")
    exact = lines.join(near, "line_hash", "left_semi").groupBy("line_hash").agg(F.count_distinct("site").alias("exact_sites"))
    return (
        spread.join(exact, "line_hash", "left")
        .where(sure | (F.col("exact_sites") >= min_sites))
        .select("line_hash", "first_doc")
    )


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without their shared lines, with ``n_lines`` and ``n_removed`` added or replaced.

    Other columns stay as they are, and repeated rows stay repeated.  A null text stays null.  Lines are compared without the spaces around them;
    blank lines stay.  Documents without an id keep no first copy of a line that
    also stands in a document with one.
    """
    lines = materialize(site_lines(docs, site), "lines")
    shared = shared_lines(lines, min_sites)
    later = ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
    removed = lines.join(shared, "line_hash").where(later).groupBy("row_key").agg(F.collect_set("place").alias("removed_places"))
    text = F.col("own.text")
    kept = let(
        F.split(text, "\n"),
        lambda parts: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("removed_places")), lambda i: parts[i]), "\n"
        ),
    )
    own = {name: F.col(f"own.`{name}`") for name in docs.columns}
    columns = own | {
        "text": F.when(F.col("removed_places").isNull(), text).otherwise(kept),
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long"),
        "n_removed": F.coalesce(F.size("removed_places"), F.lit(0)).cast("long"),
    }
    joined = docs.select(F.struct("*").alias("own"), F.xxhash64("doc_id", "text").alias("row_key")).join(removed, "row_key", "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def shared_line_removal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    cleaned = drop_shared_lines(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
