"""Quality rules: how much of a text repeats itself.

Machine-made and boilerplate pages say the same thing over and over. For
several lengths n the share of a text's word characters that lie inside
n-word windows which stood before is measured, as is the share of characters
in lines which stood before; a text above any limit is rejected. Windows are
found with rolling hashes over numpy arrays, many texts at a time. A window of
n + 1 words can only repeat where one of n words does, so each length looks
only at what the one before it left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hindcast.llm.words import Block, find_words, hash_runs, mix64, repeated, text_blocks, window_hashes

# Largest accepted share of word characters in repeated windows of n words.
# One repeated notice in a short page stays below them.
WINDOW_LIMITS = {5: 0.20, 7: 0.18, 10: 0.16}
# Largest accepted share of word characters in lines that stood before.
LINE_LIMIT = 0.20
# Largest accepted number of symbols for each word.
SYMBOL_LIMIT = 0.1
MIN_WORDS = 50

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def _sums(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, values, n).astype(np.int64)


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """Counts and repeated shares of every text of a block."""
    n, data, w = len(block), block.data, find_words(block)
    # Characters are bytes that do not continue another one.
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOL[data])])
    size = chars[w.end] - chars[w.start]
    out = {
        "n_words": np.bincount(w.text, minlength=n),
        "word_chars": _sums(size, w.text, n),
        "n_symbols": np.diff(symbols[block.offsets]),
    }
    total = np.maximum(out["word_chars"], 1)

    hashes = hash_runs(data, w.start, w.end)
    own = mix64(w.text.astype(np.uint64) + np.uint64(1))  # keeps the texts apart
    at = np.arange(len(w))
    for width in (3, *WINDOW_LIMITS):
        at = at[at + width <= len(w)]
        at = at[w.text[at] == w.text[at + width - 1]]
        again, earlier = repeated(window_hashes(hashes, width)[at] ^ own[at])
        # The base count takes every copy, the shares only those after the first.
        copies = at[again if width == 3 else earlier]
        at = at[again]
        edge = np.bincount(copies, minlength=len(w) + 1) - np.bincount(copies + width, minlength=len(w) + 1)
        covered = np.cumsum(edge[: len(w)]) > 0
        if width == 3:
            out["n_repeat_words"] = _sums(covered, w.text, n)
        else:
            out[f"repeat_{width}"] = _sums(covered * size, w.text, n) / total

    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, block.offsets[:-1], [0]]))
    breaks = breaks[breaks < len(data)]
    ends = np.append(breaks[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    in_line = np.searchsorted(breaks, w.start, "right") - 1
    words = np.bincount(in_line, minlength=len(breaks)) if len(breaks) else np.zeros(0, np.int64)
    line = np.flatnonzero(words)
    text = np.searchsorted(block.offsets, breaks[line], "right") - 1
    own = mix64(text.astype(np.uint64) + np.uint64(1))
    _, earlier = repeated(hash_runs(data, breaks[line], ends[line]) ^ own)
    line_chars = np.bincount(in_line, size, len(breaks))[line] if len(breaks) else np.zeros(0)
    out["n_dup_lines"] = _sums(earlier, text, n)
    out["repeat_lines"] = _sums(earlier * line_chars, text, n) / total
    return out


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (*(f"repeat_{n}" for n in WINDOW_LIMITS), "repeat_lines")


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts and repeated shares.

    Columns: ``doc_id``, the counts in ``COUNTS`` (long) and the shares in
    ``SHARES`` (double, 0 to 1). A null or empty text, or one without words,
    has zeros everywhere. Repeated ids stay separate rows. Other columns of
    ``docs`` are not read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = measure_block(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        *(pa.array(found[c].astype(np.int64)) for c in COUNTS),
                        *(pa.array(found[c].astype(np.float64)) for c in SHARES),
                    ],
                    names=["doc_id", *COUNTS, *SHARES],
                )

    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType)])
    for names, kind in ((COUNTS, "long"), (SHARES, "double")):
        for name in names:
            schema = schema.add(name, kind)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(measure, schema)


def judge_repetition(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated three-word windows. ``kept``: not failed and within every limit.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fits = (F.col("repeat_lines") <= LINE_LIMIT) & (F.col("n_symbols") <= SYMBOL_LIMIT * F.col("n_words"))
    for n, limit in WINDOW_LIMITS.items():
        fits &= F.col(f"repeat_{n}") <= limit
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fits)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows that pass the rules, with all their columns; ids may be missing or repeated."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return judge_repetition(measure_repetition(rows, "row", "text")).where("kept").select("doc_id.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and the verdict for every document of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_repetition(measure_repetition(docs))
