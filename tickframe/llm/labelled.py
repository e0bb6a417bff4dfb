"""Labelled texts for training, and the fold that no model learns from."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5
TRAINING_DOCUMENTS = 6000
TRAINING_BYTES = 24 << 20
# Texts that take more than this part of the bytes come after all others, shortest first.
LONG_SHARE = 0.01


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is kept for measuring; a null id does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCUMENTS) -> pa.Table:
    """``text``, ``lang`` and ``label`` of at most ``most`` labelled documents, picked by hash.

    Only ids outside the held-out fold are taken, and as many of label 0 as of
    label 1 where there are enough.  Texts come in the order of their hash, very
    long ones last, until they fill ``TRAINING_BYTES``; null texts count as empty.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    zeros, ones = (known.where(F.col("label") == value).orderBy(order, "doc_id").limit(most // 2) for value in (0, 1))
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(zeros.union(ones)), "doc_id")
    size = F.octet_length("text")
    rows = rows.withColumn("place", F.struct(F.greatest(size, F.lit(int(LONG_SHARE * TRAINING_BYTES))).alias("size"), order.alias("hash")))
    sizes = np.cumsum([r.size for r in rows.select("place", size.alias("size")).orderBy("place").collect()])
    fitting = int(np.searchsorted(sizes, TRAINING_BYTES, side="right"))
    return rows.orderBy("place", "text").limit(max(fitting, 1)).select("text", "lang", "label").toArrow()
