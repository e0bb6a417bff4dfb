"""Rearrange documents for fill-in-the-middle training, and put them back.

A document is cut twice between tokens, and its middle moves behind its suffix, so
that a model learns to write it from both sides.  A mark announces each part.

A whole batch of texts is moved at once.  The cuts divide its bytes into ranges, and
each range moves by one distance.  A difference array holds the changes of that
distance, and its running sum gives every byte its place in the output.  The way
back finds the marks and gathers each byte from where its range lies now.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm.batches import text_slices
from tickframe.llm.tables import read_documents
from tickframe.llm.text_arrays import TextBuffer, find_words, text_buffer

SEED = 42
PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
MARKS = np.frombuffer(b"<P><S><M>", np.uint8).reshape(3, 3)
PREFIX, SUFFIX, MIDDLE = range(3)
PLAIN_FORM, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SLICE_BYTES = 2 << 20


def mark_places(data: np.ndarray) -> np.ndarray:
    """Where the marks begin."""
    at = np.flatnonzero(data[: max(len(data) - 2, 0)] == ord("<"))
    return at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], MARKS[:, 1])]


def distances(begins: np.ndarray, moved: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, from the ranges' begins in order and the distance of each range."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, begins, np.diff(moved, prepend=0))
    return np.cumsum(change[:-1])


def part_begins(sizes: np.ndarray, suffix_first: np.ndarray) -> np.ndarray:
    """Where prefix, suffix and middle begin in a rearranged text, from their sizes; one row per text."""
    first = np.where(suffix_first, SUFFIX, PREFIX)
    second = len(MARKS[0]) * 2 + sizes[np.arange(len(sizes)), first]
    begins = np.empty_like(sizes)
    begins[:, PREFIX] = np.where(suffix_first, second, 3)
    begins[:, SUFFIX] = np.where(suffix_first, 3, second)
    begins[:, MIDDLE] = 9 + sizes[:, PREFIX] + sizes[:, SUFFIX]
    return begins


def strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive strings of ``sizes`` bytes as one Arrow array."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def rearranged(buffer: TextBuffer, cuts: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> pa.Array:
    """Every text with its middle, between its two ``cuts``, moved to the end; plain texts as they are."""
    edges = np.column_stack([buffer.starts, cuts, buffer.ends])
    sizes = np.diff(edges, axis=1)[:, [0, 2, 1]]
    total = buffer.ends - buffer.starts + np.where(plain, 0, MARKS.size)
    starts = np.cumsum(total) - total
    begins = part_begins(sizes, suffix_first) + starts[:, None]
    moved = np.where(plain[:, None], (starts - buffer.starts)[:, None], begins[:, [PREFIX, MIDDLE, SUFFIX]] - edges[:, :3])
    size = int(total.sum())
    # The byte between two texts is a range of its own; it moves behind the output and is dropped there.
    moved = np.column_stack([moved, size - buffer.ends])
    used = int(buffer.ends[-1]) + 1 if len(buffer.ends) else 0
    out = np.empty(size + 1, np.uint8)
    out[np.arange(used) + distances(edges.ravel(), moved.ravel(), used)] = buffer.data[:used]
    for part, mark in enumerate(MARKS):
        out[begins[~plain, part][:, None] - 3 + np.arange(3)] = mark
    return strings(out[:size], total)


def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts as they were before :func:`rearranged`, from nothing but the result and its form."""
    buffer = text_buffer(texts)
    forms = np.array(forms.to_pylist(), dtype=object)
    moved_texts, suffix_first = forms != PLAIN_FORM, forms == SUFFIX_FIRST
    at = mark_places(buffer.data)
    at = at[moved_texts[np.searchsorted(buffer.starts, at, side="right") - 1]].reshape(-1, 3)
    sizes = np.diff(np.column_stack([at, buffer.ends[moved_texts]]), axis=1) - 3
    first = suffix_first[moved_texts]
    # Prefix, middle and suffix in the order of the original text: where each lies now, and its size.
    order = np.where(first[:, None], [1, 2, 0], [0, 2, 1])
    places = np.column_stack([buffer.starts] * 3)
    parts = np.column_stack([buffer.ends - buffer.starts, np.zeros((len(forms), 2), np.int64)])
    places[moved_texts] = np.take_along_axis(at, order, axis=1) + 3
    parts[moved_texts] = np.take_along_axis(sizes, order, axis=1)
    begins = np.cumsum(parts).reshape(parts.shape) - parts
    size = int(parts.sum())
    source = np.arange(size) + distances(begins.ravel(), (places - begins).ravel(), size)
    return strings(buffer.data[source], parts.sum(axis=1))


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``text`` of every document.

    A token is a word with the blanks before it, or the blanks at a text's end; ``n``
    counts them.  A hash of seed and id picks the form and the two cuts, so equal ids
    are treated alike, and a missing id counts as empty.  The form is ``psm``
    (prefix, suffix, middle), ``spm`` or ``plain``: unchanged, as are null texts,
    which count as empty, and texts that hold a mark themselves.  The lengths are
    code points, null if plain.  A text of any length is moved whole; it takes about
    forty times its size in memory.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]

    def rearrange(batches):
        for batch in text_slices(batches, size=SLICE_BYTES):
            buffer = text_buffer(batch["text"])
            words = find_words(buffer)
            one, two, form, order = (batch[f"draw_{i}"].to_numpy() for i in range(4))
            n_words = np.diff(words.first)
            ends = np.append(words.ends, 0)
            last = np.where(n_words > 0, ends[words.first[1:] - 1], buffer.starts)
            n = n_words + (last < buffer.ends)
            counts = np.sort(np.column_stack([one % (n + 1), two % (n + 1)]), axis=1)
            inside = ends[np.minimum(words.first[:-1, None] + counts - 1, len(words.ends))]
            cuts = np.where(counts == 0, buffer.starts[:, None], np.where(counts > n_words[:, None], buffer.ends[:, None], inside))
            plain = (buffer.starts == buffer.ends) | (form % 100 >= 100 - plain_percent)
            plain[np.searchsorted(buffer.starts, mark_places(buffer.data), side="right") - 1] = True
            suffix_first = order % 100 < suffix_first_percent
            letters = np.concatenate([[0], np.cumsum((buffer.data & 0xC0) != 0x80)])
            chars = np.diff(letters[np.column_stack([buffer.starts, cuts])], axis=1)
            columns = [
                batch["doc_id"],
                pa.array(n, pa.int64()),
                pa.array(np.where(plain, PLAIN_FORM, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))),
                *(pa.array(chars[:, i], pa.int64(), mask=plain) for i in range(2)),
                rearranged(buffer, cuts, plain, suffix_first),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    return docs.select("doc_id", "text", *draws).mapInArrow(rearrange, schema)


def restore_texts(moved: DataFrame) -> DataFrame:
    """The same rows with the original ``text``; other columns than ``text`` and ``form`` pass through."""

    def restore(batches):
        for batch in text_slices(batches, size=SLICE_BYTES):
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", restored(batch["text"], batch["form"]))

    return moved.mapInArrow(restore, moved.schema)


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with checksums of the rearranged text and of the text restored from it."""
    moved = fill_in_middle(read_documents(spark, folder))
    back = restore_texts(moved.withColumn("output_sha256", F.sha2("text", 256)))
    return back.withColumn("restored_sha256", F.sha2("text", 256)).drop("text")
