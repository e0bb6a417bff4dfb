"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence and dealt at random into
groups.  Within a group the pieces, longest first, each go into the first
sequence with room (first-fit decreasing).  A tournament tree over the free room
of the sequences finds that sequence in logarithmic time.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickframe.llm.batches import text_slices
from tickframe.llm.tokens import encode_texts
from tickframe.llm.tables import read_documents

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_DOCUMENTS = 4096
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of each document's token ids: at most ``sequence_tokens`` ids, little-endian.

    A null or empty text is the end id alone.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    ranks = (folder / VOCABULARY_FILE).read_bytes()

    def cut(batches):
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts(batch["text"], ranks, END_ID), strict=True):
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
            columns = zip(*rows, strict=True)
            types = [pa.int64()] * 4 + [pa.binary()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=PIECES.names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces in the given order, the first bin with room and the offset inside it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    documents: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    ``documents`` is the number of documents; it sets the number of groups, so
    that a group's size does not grow with the corpus.  All pieces of a document
    share a group.  Other columns are kept.  Reruns give the same sequences.
    """
    groups = max(1, -(-documents // group_documents))

    def pack(table: pa.Table) -> pa.Table:
        group = table["pack_group"][0].as_py()
        table = table.drop_columns(["pack_group"]).take(
            pc.sort_indices(table, [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        )
        bins, offsets = first_fit(table["length"].to_numpy(), sequence_tokens)
        return table.append_column("sequence_id", pa.array(bins + (group << 32))).append_column("offset", pa.array(offsets))

    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(pack, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed pieces of all documents, with their token ids in ``ids``."""
    return pack_pieces(token_pieces(docs, tokenizer_dir), docs.count())


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    The ids themselves are left behind before the pieces are dealt to groups.
    """
    docs = read_documents(spark, folder)
    pieces = token_pieces(docs).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return pack_pieces(pieces, docs.count()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
