"""Remove passages that stand elsewhere in the corpus, byte for byte.

Every string of a given length (400 bytes, if not said otherwise) that starts at
two places is found, wherever it starts. Sorting all suffixes of the corpus is out of reach, so equal strings
are brought together by their content instead:

1. Each string is filed under the 64 bytes in it whose hash is smallest, its
   anchor (less for shorter strings). Equal strings have equal anchors.
   Neighbouring strings share one, so a text falls into spans of about 170
   strings, and one row stands for a span.
2. Spans that are equal as a whole repeat as a whole.
3. Of spans with one anchor that differ somewhere, one for each content is cut
   into blocks of 16 strings, which are compared in the same way: equal blocks
   repeat as a whole, and blocks that share only the bytes common to all their
   strings are compared string by string.

All counting is by hash, so a passage that stands in many documents is summed
up before it moves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm.keys import with_keys
from hindcast.llm.pieces import spread
from hindcast.llm.words import BYTE_CODES, STEP, Block, mix64, powers, text_blocks
from hindcast.session import job_dir, release_shuffles

LENGTH = 400
BLOCK_STRINGS = 16
# Documents are first matched by a hash with this many values, which every task can hold.
BUCKETS = 1 << 17
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def anchor_bytes(length: int) -> int:
    """Bytes of an anchor: 64 of 400."""
    return max(length * 4 // 25, 1)


class RunHashes:
    """Hashes of any run of bytes of a block, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(len(data)), out=self.sums[1:])
        self.shift = np.full(len(data) + 1, BACK, np.uint64)
        self.shift[0] = 1
        self.shift = np.multiply.accumulate(self.shift)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.shift[start])


def find_spans(block: Block, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Spans of a block.

    Text, first string's place in it, number of strings, bytes from there to the
    anchor, hashes of the anchor and of the whole span.
    """
    n, anchor_size = len(block.data) - length + 1, anchor_bytes(length)
    sizes = np.diff(block.offsets)
    if n <= 0 or sizes.max() < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = RunHashes(block.data)
    place = np.arange(len(block.data) - anchor_size + 1)
    anchors = hashes.of(place, place + anchor_size)
    # The smallest hash of a stretch, with its place in the low bits.
    least = anchors >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
    reach, want = 1, length - anchor_size + 1
    while 2 * reach <= want:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (want - reach)], least[want - reach :])
    start = spread(block.offsets[:-1], np.maximum(sizes - length + 1, 0))  # strings inside one text
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    low, at = start[first], anchor[first]
    whole = hashes.of(low, low + count - 1 + length) ^ mix64((count << 32 | at - low).astype(np.uint64))
    text = np.searchsorted(block.offsets, low, "right") - 1
    return text, low - block.offsets[text], count, at - low, anchors[at].view(np.int64), whole.view(np.int64)


SPAN_COLUMNS = "doc_id long, low long, n long, ahead long, anchor long, whole long"
CONTENT_COLUMNS = "doc_id long, span long, n long, ahead long, content binary"
PART_COLUMNS = "doc_id long, low long, n long, span long, anchor long, whole long"


def _spans(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, *found = find_spans(block, length)
                ids = batch.column(0).take(pa.array(text + block.first))
                names = ["doc_id", "low", "n", "ahead", "anchor", "whole"]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found)], names=names)

    return docs.select("doc_id", "text").mapInArrow(find, SPAN_COLUMNS)


def _contents(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``spans`` listed with each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(block.first, len(block))
                spans, text = lists.flatten(), np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
                low, n, ahead = (spans.field(name) for name in ("low", "n", "ahead"))
                sizes = n.to_numpy() + length - 1
                data = block.data[spread(low.to_numpy() + block.offsets[text], sizes)]
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                content = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                ids = batch.column(0).take(pa.array(text + block.first))
                names = ["doc_id", "span", "n", "ahead", "content"]
                yield pa.RecordBatch.from_arrays([ids, low, n, ahead, content], names=names)

    return docs.select("doc_id", "text", "spans").mapInArrow(find, CONTENT_COLUMNS)


def find_parts(data: np.ndarray, begin: np.ndarray, n: np.ndarray, ahead: np.ndarray, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut runs of ``n`` strings from ``begin`` on into parts of at most ``size``, by their distance from the anchor.

    Equal strings thus come to lie in parts of one number. Returned are each
    part's run, first string in it, number of strings, the hash of the bytes that
    any string of that part holds, and the hash of the whole part.
    """
    hashes = RunHashes(data)
    lowest = (ahead - n + 1) // size
    count = ahead // size - lowest + 1
    run = np.repeat(np.arange(len(n)), count)
    number = spread(lowest, count)
    last = ahead[run] - number * size
    first = last - size + 1
    at = begin[run]
    shared = hashes.of(at + last, at + first + length) ^ mix64(number.astype(np.uint64))
    first, last = np.maximum(first, 0), np.minimum(last, n[run] - 1)
    shape = (last - first) << 32 | ahead[run] - first
    whole = hashes.of(at + first, at + last + length) ^ mix64(shape.astype(np.uint64))
    return run, first, last - first + 1, shared.view(np.int64), whole.view(np.int64)


def _parts(contents: DataFrame, size: int, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, len(batch), 2000)):
                ids, span, n, ahead, content, skip = part.columns
                n, ahead, skip = (c.to_numpy() for c in (n, ahead, skip))
                data = np.frombuffer(b"".join(content.to_pylist()), np.uint8)
                sizes = n + length - 1
                run, first, count, *hashes = find_parts(data, np.cumsum(sizes) - sizes, n, ahead, size, length)
                low = span.to_numpy()[run] + skip[run] + first
                columns = [ids.take(pa.array(run)), pa.array(low), pa.array(count), span.take(pa.array(run)), *map(pa.array, hashes)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "low", "n", "span", "anchor", "whole"])

    return contents.select("doc_id", "span", "n", "ahead", "content", "skip").mapInArrow(find, PART_COLUMNS)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read again.

    A stored side of a join is dealt anew, so that adaptive execution can split a
    key that holds many rows of the other side.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _copied(parts: DataFrame, path: str, keep_first: bool) -> DataFrame:
    """``doc_id``, ``low`` and ``n`` of the parts whose whole content stands elsewhere too."""
    place = F.struct("doc_id", "low")
    first = [F.min(place).alias("first")] if keep_first else []
    several = parts.groupBy("whole").agg(F.count("*").alias("copies"), *first).where("copies > 1").drop("copies")
    copied = parts.join(_stored(several, f"{path}-several"), "whole")
    if keep_first:
        copied = copied.where(place != F.col("first"))
    return copied.select("doc_id", "low", "n")


def _undecided(parts: DataFrame, path: str) -> DataFrame:
    """The first part of each content, where one anchor has several contents.

    Copies are summed up before the anchors are looked at, as one anchor may stand in many documents.
    """
    mixed = parts.groupBy("anchor").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b").select("anchor")
    place = F.struct(*[c for c in parts.columns if c != "whole"])
    firsts = parts.groupBy("whole").agg(F.min(place).alias("first")).select("first.*")
    return firsts.join(_stored(mixed, f"{path}-mixed"), "anchor", "left_semi").drop("anchor")


def repeated_strings(docs: DataFrame, keep_first: bool = False, length: int = LENGTH) -> DataFrame:
    """Runs of strings that also start elsewhere: ``doc_id``, ``low`` (byte of the first) and ``n``.

    With ``keep_first`` the first place of each string, by ``doc_id`` and byte, is left out.
    """
    root = job_dir(docs.sparkSession, "repeats")
    in_spans, in_blocks, in_strings = (os.path.join(root, name) for name in ("spans", "blocks", "strings"))

    spans = _stored(_spans(docs, length), in_spans)
    asked = _undecided(spans, in_spans).groupBy("doc_id").agg(F.collect_list(F.struct("low", "n", "ahead")).alias("spans")).checkpoint()
    likely = docs.join(F.broadcast(asked.select(_bucket().alias("bucket")).distinct()), _bucket() == F.col("bucket"), "left_semi")
    contents = _stored(_contents(likely.select("doc_id", "text").join(asked, "doc_id"), length), os.path.join(root, "contents"))
    blocks = _stored(_parts(contents.withColumn("skip", F.lit(0).cast("long")), BLOCK_STRINGS, length), in_blocks)

    skip = (F.col("low") - F.col("span")).alias("skip")
    open_blocks = _undecided(blocks, in_blocks).select("doc_id", "span", skip, F.col("n").alias("strings"))
    cut = contents.join(open_blocks, ["doc_id", "span"]).select(
        "doc_id",
        "span",
        F.col("strings").alias("n"),
        (F.col("ahead") - F.col("skip")).alias("ahead"),
        F.substring("content", F.col("skip").cast("int") + 1, F.col("strings").cast("int") + length - 1).alias("content"),
        "skip",
    )
    strings = _stored(_parts(cut, 1, length), in_strings)
    copied = [_copied(x, path, keep_first) for x, path in ((spans, in_spans), (blocks, in_blocks), (strings, in_strings))]
    return copied[0].union(copied[1]).union(copied[2])


def cut_repeats(docs: DataFrame, keep_first: bool = False, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept`` (the remaining bytes) of every document.

    ``doc_id`` (long) must be unique and not null. A null text counts as empty.
    Every byte inside a repeated string goes; with ``keep_first`` each string
    stays at its first place. With ``whole_characters`` a character goes if any of
    its bytes does, so what remains is text.
    """
    docs = docs.select("doc_id", "text")
    runs = repeated_strings(docs, keep_first, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "n")).alias("runs")).checkpoint()
    release_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    low, n = (found.values.field(k).to_numpy() for k in range(2))
                    np.add.at(edge, low, 1)
                    np.add.at(edge, low + n - 1 + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                if whole_characters and gone.any():
                    begins = np.flatnonzero(data & 0xC0 != 0x80)
                    sizes = np.diff(np.append(begins, len(data)))
                    gone = np.repeat(np.logical_or.reduceat(gone, begins), sizes)
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(list(x), t) for x, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only documents that may lose something are moved to their runs.
    buckets = F.broadcast(runs.select(_bucket().alias("bucket")).distinct())
    touched = docs.join(buckets, _bucket() == F.col("bucket"), "left_semi").join(runs, "doc_id", "left")
    others = docs.join(buckets, _bucket() == F.col("bucket"), "left_anti")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    zero = F.lit(0).cast("long")
    return touched.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").union(
        others.select("doc_id", F.octet_length(whole).cast("long"), zero, zero, whole)
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``; texts that are empty then are dropped.

    A passage has ``length`` bytes or more. ``n_chars``, if there, is counted anew.
    Repeated rows are one document: all of them keep what it keeps.
    """
    rows, unique = with_keys(docs)
    once = rows if unique else rows.dropDuplicates(["doc_id"])
    left = cut_repeats(once, True, length, whole_characters=True).where("octet_length(kept) > 0")
    both = rows.select("doc_id", "row").join(left.select("doc_id", F.col("kept").cast("string").alias("left")), "doc_id")
    left = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return both.select(*[left.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when all repeated passages go, and a checksum of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
