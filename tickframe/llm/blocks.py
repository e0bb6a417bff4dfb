"""Documents in blocks of consecutive ids, so that earlier blocks hold smaller ids."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 8 << 20
BLOCKS_PER_RANGE = 8


def with_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and a whole-number ``block``, and how many blocks there are.

    A block opens with the first document that begins after a further ``block_bytes`` of
    text, so it holds at most that much and one more text.  Equal ids share a block.
    Rows without an id form a block of their own after all others.
    """
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    ranges = max(1, (sizes.agg(F.sum("bytes").alias("bytes")).first().bytes or 0) // (BLOCKS_PER_RANGE * block_bytes))

    def openings(batches):
        total, last = 0, -1
        for batch in filter(len, batches):
            ends = total + np.cumsum(batch["bytes"].to_numpy())
            block = np.concatenate([[total], ends[:-1]]) // block_bytes
            yield pa.RecordBatch.from_arrays([batch["doc_id"].filter(pa.array(np.diff(block, prepend=last) > 0))], ["doc_id"])
            total, last = ends[-1], block[-1]

    ordered = sizes.where("doc_id IS NOT NULL").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    bounds = {row.doc_id for row in ordered.mapInArrow(openings, "doc_id long").collect()}
    splits = [-math.inf, *sorted(bounds or {0}), math.inf]
    cut = Bucketizer(splits=splits, inputCol="order", outputCol="block", handleInvalid="keep")
    numbered = cut.transform(docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("order")))
    return numbered.select("doc_id", "text", F.coalesce(F.col("block").cast("int"), F.lit(len(splits) - 1)).alias("block")), len(splits)


def in_id_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows by id, nulls last, and the rank of each row's id; equal ids share a rank."""
    table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()
    ids = table["doc_id"]
    if len(ids) == 0:
        return table, np.zeros(0, np.int64)
    changed = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    return table, np.concatenate([[0], np.cumsum(changed | (missing[1:] & ~missing[:-1]))])


def repeats_earlier(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each key, whether a row of a smaller rank has it too; ranks ascend."""
    order = np.argsort(keys, kind="stable")
    sorted_keys, sorted_ranks = keys[order], ranks[order]
    opens = np.ones(len(keys), dtype=bool)
    opens[1:] = sorted_keys[1:] != sorted_keys[:-1]
    first = sorted_ranks[np.flatnonzero(opens)][np.cumsum(opens) - 1]
    out = np.empty(len(keys), dtype=bool)
    out[order] = sorted_ranks > first
    return out


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range that begins at ``starts`` (all distinct)."""
    change = np.zeros(size + 1, dtype=np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All numbers of a binary column in a row."""
    parts = [np.frombuffer(value.as_buffer(), dtype=kind) for value in column if value.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
