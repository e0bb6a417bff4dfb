"""Quality classifier: averaged subword embeddings with a softmax, trained by gradient descent.

Words and the character n-grams inside the text are hashed to rows of one
embedding table.  A document is the mean of its rows, and a linear softmax layer
turns the mean into a probability.  As that layer is linear, a trained model
comes down to one number per row, which makes scoring a lookup and a mean.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.batches import text_slices
from tickframe.llm.labelled import held_out, training_sample
from tickframe.llm.tables import read_documents, read_labels
from tickframe.llm.text_arrays import MIX_A, TextBuffer, find_words, hash_spans, text_buffer

ROW_BITS = 17
NGRAM_BYTES = (3, 5)
DIMENSIONS = 16
EPOCHS = 6
LEARNING_RATE = 0.5
GOOD_FROM = 0.3
TRAINING_DOCUMENTS = 2500
BLOCK_BYTES = 1 << 20
FILL_ROWS = 1 << 14
PAIR_ROWS = (len(NGRAM_BYTES) + 1) << ROW_BITS
# Rows without effect that every text has, so that a few letters alone decide little.
QUIET_ROWS = 50


def ngram_rows(buffer: TextBuffer, start: int, stop: int) -> list[np.ndarray]:
    """For each n-gram length, the table rows of the n-grams that begin at ``start`` to ``stop``."""
    eights = buffer.eights()[start:stop]
    rows = []
    for part, size in enumerate(NGRAM_BYTES):
        gram = (eights << np.uint64(64 - 8 * size)) * MIX_A
        rows.append((gram >> np.uint64(64 - ROW_BITS)).astype(np.int64) + (part << ROW_BITS))
    return rows


def word_rows(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Two table rows per word, and the index of each text's first row.

    The first row is the word's own.  The second stands for its pair with the
    word before: one row for all pairs of equal words, one for all others.
    """
    words = find_words(buffer)
    hashes = hash_spans(buffer, words.starts, words.ends)
    own = (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64) + (len(NGRAM_BYTES) << ROW_BITS)
    pair = np.full(len(own), PAIR_ROWS, dtype=np.int64)
    pair[1:] += hashes[1:] == hashes[:-1]
    return np.stack([own, pair], axis=1).ravel(), 2 * words.first


@dataclass
class QualityModel:
    """``row_scores`` adds up to a document's log odds when averaged over its rows."""

    row_scores: np.ndarray
    bias: float

    def score(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The probability of a good text for each text; an empty text has the bias alone."""
        buffer = text_buffer(texts)
        rows, first = word_rows(buffer)
        total = np.diff(np.concatenate([[0.0], np.cumsum(self.row_scores[rows], dtype=np.float64)])[first])
        lengths = buffer.ends - buffer.starts
        bounds = np.append(buffer.starts, buffer.ends[-1] + 1 if len(lengths) else 0)
        for start in range(0, int(bounds[-1]), BLOCK_BYTES):
            stop = min(start + BLOCK_BYTES, int(bounds[-1]))
            values = sum(self.row_scores[r] for r in ngram_rows(buffer, start, stop)).astype(np.float64)
            sums = np.concatenate([[0.0], np.cumsum(values)])
            cuts = np.clip(bounds, start, stop) - start
            total += np.diff(sums[cuts])
        count = np.diff(first) + len(NGRAM_BYTES) * (lengths + 1) + QUIET_ROWS
        odds = np.where(lengths > 0, total / count, 0.0) + self.bias
        return 1 / (1 + np.exp(-odds))


def train(texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit the embedding table and the softmax layer one document at a time."""
    random = np.random.default_rng(seed)
    table = np.empty((PAIR_ROWS + 2, DIMENSIONS), np.float32)
    for start in range(0, len(table), FILL_ROWS):
        part = table[start : start + FILL_ROWS]
        part[:] = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, part.shape)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    # All examples lie in two arrays, whose memory goes back to the system at the end.  They have room
    # for the most rows that texts of this length can have; what stays unused takes no memory.
    room = (len(NGRAM_BYTES) + 1) * ((pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts))
    all_ids, all_shares = np.empty(room, np.int32), np.empty(room, np.float32)
    examples, end = [], 0
    for i in range(len(texts)):
        buffer = text_buffer(texts[i : i + 1].combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts[i : i + 1])
        found = np.concatenate([word_rows(buffer)[0], *ngram_rows(buffer, 0, int(buffer.ends[0]) + 1)])
        ids, counts = np.unique(found, return_counts=True)
        own = slice(end, end := end + len(ids))
        all_ids[own], all_shares[own] = ids, counts / (len(found) + QUIET_ROWS)
        examples.append((all_ids[own], all_shares[own]))
    steps = EPOCHS * len(examples)
    for step, i in enumerate(np.concatenate([random.permutation(len(examples)) for _ in range(EPOCHS)])):
        ids, shares = examples[i]
        mean = shares @ table[ids]
        scores = mean @ layer + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[labels[i]] -= 1
        rate = np.float32(LEARNING_RATE * (1 - step / steps))
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= rate * error
        # Each row moves by its share in the text times the number of distinct rows, so long and short texts teach alike.
        table[ids] -= (rate * np.minimum(shares * len(ids), 20))[:, None] * back
    direction = layer[:, 1] - layer[:, 0]
    return QualityModel((table @ direction).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` to documents; other columns stay as they are."""
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def score(batches):
        for batch in text_slices(batches):
            yield batch.append_column("quality_score", pa.array(model.score(batch["text"])))

    return docs.mapInArrow(score, schema)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality``, learned from a bounded sample outside the held-out fold.

    Without any labelled text the model gives every document one half.
    """
    sample = training_sample(docs, labels, "quality", TRAINING_DOCUMENTS)
    return train(sample["text"], sample["label"].to_numpy())


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score and class of every document."""
    docs = read_documents(spark, folder)
    model = fit_quality_model(docs, read_labels(spark, folder))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
