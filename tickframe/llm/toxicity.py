"""Toxicity classifier: a convolutional network over hashed word embeddings.

A word's vector is the sum of the table rows of the word and of its first four,
six and eight bytes, so inflected and compound forms share what their stem
teaches.  Case and punctuation are ignored.

Filters one, two and three words wide run over the whole text, the largest
response of each filter is kept, and a logistic layer joins them.  Training is
plain gradient descent.  The first embedding dimension starts at how much more
often a word occurs in toxic training texts, so the filters find the telling
words early.

Where to divide toxic from clean texts is settled on texts that the model did not learn
from: a trial model learns from four fifths of the sample and scores the rest.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.batches import text_slices
from tickframe.llm.labelled import held_out, training_sample
from tickframe.llm.tables import read_documents, read_labels
from tickframe.llm.text_arrays import find_words, hash_spans, mix, plain_letters, text_buffer

ROW_BITS = 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
LEARNING_RATE = 0.01
SETTLED = 0.01
TOXIC_FROM = 0.5
# One in so many texts of the sample is kept from the trial model.
UNSEEN = 5
# A share of clean texts called toxic counts as much as twice that share of toxic texts missed.
FALSE_ALARM_COST = 2
# A language gets a threshold of its own from so many unseen toxic texts on.
LANGUAGE_TEXTS = 50
SLICE_BYTES = 4 << 20
BLOCK_WORDS = 1 << 17
PAD = max(WIDTHS) - 1
STEM_BYTES = (4, 6, 8)
PIECES = 1 + len(STEM_BYTES)


def padded_rows(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of each word, with ``PAD`` empty words after each text, and where each text begins."""
    buffer = plain_letters(text_buffer(texts))
    words = find_words(buffer)
    hashes = [hash_spans(buffer, words.starts, words.ends)]
    opening, lengths = buffer.eights()[words.starts], words.ends - words.starts
    for size in STEM_BYTES:
        unused = (8 * (8 - np.minimum(lengths, size))).astype(np.uint64)
        hashes.append(mix((opening << unused) + np.uint64(size)))
    hashed = np.stack([(h >> np.uint64(64 - ROW_BITS)).astype(np.int32) for h in hashes], axis=1)
    first = words.first + PAD * np.arange(len(words.first))
    rows = np.full((first[-1] + PAD, PIECES), 1 << ROW_BITS, dtype=np.int32)
    rows[np.arange(len(hashed)) + PAD * words.text_index()] = hashed
    return rows, first


def word_vectors(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = table[rows[:, 0]]
    for piece in range(1, PIECES):
        total += table[rows[:, piece]]
    return total


@dataclass
class ToxicityModel:
    """``table`` has one more row than hashes, all zero, for the padding."""

    table: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: dict = field(default_factory=dict)

    def score(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The probability that each text is toxic; an empty text counts as padding alone."""
        rows, first = padded_rows(texts)
        pooled = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), np.float32)
        for start in range(0, int(first[-1]), BLOCK_WORDS):
            stop = min(start + BLOCK_WORDS, int(first[-1]))
            vectors = word_vectors(self.table, rows[start : stop + PAD])
            text = np.searchsorted(first, start, side="right") - 1
            until = np.searchsorted(first, stop, side="left")
            cuts = np.maximum(first[text:until], start) - start
            for part, (width, filters) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                response = sum(vectors[j : j + stop - start] @ filters[j] for j in range(width))
                own = slice(part * FILTERS, (part + 1) * FILTERS)
                pooled[text:until, own] = np.maximum(pooled[text:until, own], np.maximum.reduceat(response, cuts))
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias).astype(np.float64)))


def word_odds(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per embedding row, the log odds of toxic texts among those that hold it, near zero for rare rows."""
    counts = np.zeros((2, (1 << ROW_BITS) + 1), np.float32)
    for rows, label in zip(examples, labels, strict=True):
        counts[label, np.unique(rows)] += 1
    texts = np.bincount(labels, minlength=2) + 1
    odds = np.log((counts[1] + 0.5) / texts[1]) - np.log((counts[0] + 0.5) / texts[0])
    seen = counts.sum(axis=0)
    return (odds * seen / (seen + 5) / PIECES).astype(np.float32)


def train(texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    random = np.random.default_rng(seed)
    rows, first = padded_rows(texts)
    examples = [rows[i : j] for i, j in zip(first[:-1], first[1:], strict=True)]
    table = random.normal(0, 0.05, ((1 << ROW_BITS) + 1, DIMENSIONS)).astype(np.float32)
    table[:, 0] = word_odds(examples, labels)
    table[-1] = 0
    filters = [random.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for one in filters:
        one[:, 0, : FILTERS // 2] += 1 / len(one)
    output = np.full(len(WIDTHS) * FILTERS, 0.05, np.float32)
    toxic = max(labels.mean(), 1e-3) if len(labels) else 0.5
    bias = np.float32(-1.0)
    steps = EPOCHS * len(examples)
    for step, i in enumerate(np.concatenate([random.permutation(len(examples)) for _ in range(EPOCHS)])):
        own = np.concatenate([examples[i], np.full((PAD, PIECES), 1 << ROW_BITS, np.int32)])
        size = len(examples[i])
        vectors = word_vectors(table, own)
        responses = [sum(vectors[j : j + size] @ one[j] for j in range(len(one))) for one in filters]
        best = np.concatenate([r.argmax(axis=0) for r in responses])
        pooled = np.maximum(np.concatenate([r.max(axis=0) for r in responses]), 0)
        error = 1 / (1 + np.exp(-np.clip(pooled @ output + bias, -30, 30))) - labels[i]
        if abs(error) < SETTLED:
            continue
        weight = min(0.5 / toxic, 5) if labels[i] else 1
        rate = np.float32(LEARNING_RATE * weight * error * (1 - step / steps))
        back = rate * output * (pooled > 0)
        output -= rate * pooled
        bias -= rate
        for part, one in enumerate(filters):
            for f in np.flatnonzero(back[part * FILTERS : (part + 1) * FILTERS]):
                at, slope = best[part * FILTERS + f], back[part * FILTERS + f]
                window = slice(at, at + len(one))
                change = slope * one[:, :, f]
                one[:, :, f] -= slope * vectors[window]
                np.subtract.at(table, own[window], change[:, None, :] / PIECES)
        table[-1] = 0
    return ToxicityModel(table, filters, output, float(bias))


def dividing_score(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which on texts count as toxic with the least cost; of equally good ones that nearest to ``TOXIC_FROM``."""
    marks = np.append(np.unique(scores), TOXIC_FROM)
    missed = np.searchsorted(np.sort(scores[labels == 1]), marks) / max((labels == 1).sum(), 1)
    alarms = 1 - np.searchsorted(np.sort(scores[labels == 0]), marks) / max((labels == 0).sum(), 1)
    return float(marks[np.lexsort((np.abs(marks - TOXIC_FROM), np.round(missed + FALSE_ALARM_COST * alarms, 12)))[0]])


def odds(score: np.ndarray | float) -> np.ndarray | float:
    return np.log(np.clip(score, 1e-12, 1 - 1e-12) / np.clip(1 - score, 1e-12, 1))


def calibrate(model: ToxicityModel, scores: np.ndarray, labels: np.ndarray, languages: list) -> None:
    """Shift the model so that ``TOXIC_FROM`` divides unseen texts best, and set thresholds for languages with enough of them."""
    shift = odds(dividing_score(scores, labels)) - odds(TOXIC_FROM)
    model.bias -= float(shift)
    shifted = 1 / (1 + np.exp(shift - odds(scores)))
    for language in set(languages):
        own = np.array([x == language for x in languages])
        if labels[own].sum() >= LANGUAGE_TEXTS:
            model.thresholds[language] = dividing_score(shifted[own], labels[own])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic``, learned from a bounded sample outside the held-out fold."""
    sample = training_sample(docs, labels, "toxic")
    marks = sample["label"].to_numpy()
    model = train(sample["text"], marks)
    unseen = np.arange(len(marks)) % UNSEEN == 0
    if marks[unseen].any() and not marks[unseen].all():
        trial = train(sample.filter(pa.array(~unseen))["text"], marks[~unseen])
        rest = sample.filter(pa.array(unseen))
        scores = np.concatenate([trial.score(b["text"]) for b in text_slices(rest.to_batches(), size=SLICE_BYTES)])
        calibrate(model, scores, marks[unseen], rest["lang"].to_pylist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` and ``is_toxic`` to documents with ``text`` and ``lang``.

    The score depends on the text alone; ``is_toxic`` compares it with the
    threshold of the document's language, or ``TOXIC_FROM`` for one that the
    training texts lack.
    """
    schema = docs.select("*", F.lit(0.0).alias("toxicity"), F.lit(True).alias("is_toxic")).schema

    def score(batches):
        for batch in text_slices(batches, size=SLICE_BYTES):
            scores = model.score(batch["text"])
            limits = np.array([model.thresholds.get(x, TOXIC_FROM) for x in batch["lang"].to_pylist()])
            yield batch.append_column("toxicity", pa.array(scores)).append_column("is_toxic", pa.array(scores >= limits))

    return docs.mapInArrow(score, schema)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and class of every document."""
    docs = read_documents(spark, folder)
    model = fit_toxicity_model(docs, read_labels(spark, folder))
    return score_toxicity(docs.select("doc_id", "lang", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "is_toxic",
    )
