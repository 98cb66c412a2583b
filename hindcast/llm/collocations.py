"""Phrases whose words occur together far more often than apart.

Occurrences are relations that are stored and joined with themselves. The first
relation lists the words of all pieces of text in order, so that neighbours stand
at adjacent positions and pieces are apart. One step makes phrases a word longer:

1. Equal phrases are counted, first within a block of texts, then over all blocks.
2. Each block is told which of its phrases are frequent, and forgets the others.
3. Frequent phrases at adjacent positions overlap in all but their ends. Together
   they are the occurrences of the next length.

A phrase is known by the numbers of the two frequent phrases it is made of, not by
a hash, so counts are exact. Blocks have a bounded size, and a phrase moves once
for each block that holds it, however common it is. Nearly every pair of words in
a text may have to be counted, so these numbers move as packed lists.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hindcast.llm.words import IS_SPACE, LOWER, Block, find_words, mix64, text_blocks
from hindcast.session import job_dir, release_shuffles

BLOCK_BYTES = 16 << 20
# Characters that end a piece of text: . , ; : ! ? and the line breaks 0A to 0D.
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
# Numbers of phrases: the block above, the place in its list below.
LIST_BITS = 30
BLOCKS_A_TASK = 1 << 13
# Phrases that are packed or counted together.
LIST_ROWS = 1 << 20

WORDS = "block long, places binary, local int, lang string, word string, n long"
PAIRS = "block long, places binary, local int, a long, b long, n long"
LISTS = "list long, size long, packed binary"
FREQUENT = "place long, a long, b long, f long, id long"


def _pack(numbers: np.ndarray) -> bytes:
    """Integers, compressed with all their first bytes together, then all second ones, and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return pa.compress(pa.py_buffer(planes), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(block: int, places: np.ndarray, n: np.ndarray, **keys) -> Iterator[pa.RecordBatch]:
    """The occurrences of a block as one row, and its distinct phrases with their counts."""
    packed = _pack(places.astype(np.int32))
    size = pa.array([len(places)], pa.int32())
    none = {name: pa.nulls(1, column.type) for name, column in keys.items()}
    yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "places": pa.array([packed], pa.binary()), "local": size, **none, "n": pa.nulls(1, pa.int64())})
    columns = {"local": pa.array(np.arange(len(n), dtype=np.int32)), **keys, "n": pa.array(n.astype(np.int64))}
    for at in range(0, len(n), 1 << 17):
        part = {name: column.slice(at, 1 << 17) for name, column in columns.items()}
        rows = len(part["n"])
        yield pa.RecordBatch.from_pydict({"block": pa.array(np.full(rows, block)), "places": pa.nulls(rows, pa.binary()), **part})


def word_places(block: Block, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """The word at every position (-1 between pieces), and count, language and text of each distinct word."""
    breaks = IS_BREAK[block.data]
    spaced = np.where(breaks, np.uint8(0x20), LOWER[block.data])
    found = find_words(Block(block.first, spaced, block.offsets))
    ends = np.concatenate([[0], np.cumsum(found.end - found.start)])
    letters = spaced[~IS_SPACE[spaced]]
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)]
    texts = pa.Array.from_buffers(pa.large_binary(), len(found), buffers).dictionary_encode()
    langs = langs.dictionary_encode()
    code = texts.indices.to_numpy().astype(np.int64) * max(len(langs.dictionary), 1) + langs.indices.to_numpy()[found.text]
    distinct = pa.array(code).dictionary_encode()
    known = distinct.dictionary.to_numpy()
    code = distinct.indices.to_numpy()
    piece = np.cumsum(breaks)[found.start] if len(found) else found.start
    new = np.ones(len(found), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (found.text[1:] != found.text[:-1])
    places = np.full(len(found) + int(new.sum()), -1)
    places[np.arange(len(found)) + np.cumsum(new)] = code
    word = texts.dictionary.take(pa.array(known // max(len(langs.dictionary), 1))).cast(pa.large_string()).cast(pa.string())
    lang = langs.dictionary.take(pa.array(known % max(len(langs.dictionary), 1)))
    return places, np.bincount(code, minlength=len(known)), lang, word


def _word_relation(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * BLOCKS_A_TASK
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                places, n, lang, word = word_places(block, batch.column("lang").slice(block.first, len(block)))
                if len(n):
                    yield from _rows(number, places, n, lang=lang, word=word)
                    number += 1

    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(read, WORDS)


def _longer(places: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences one word longer: frequent phrases of a block at adjacent positions, joined."""

    def join(occurrences: pa.Table, known: pa.Table) -> pa.Table:
        rows = occurrences.to_pylist()
        if not rows or not len(known):
            return pa.Table.from_batches([], pa_schema)
        codes = _unpack(rows[0]["places"], rows[0]["local"], np.int32)
        known = known.sort_by("id")
        local, ids = known.column("place").to_numpy() & ((1 << LIST_BITS) - 1), known.column("id").to_numpy()
        number = np.full(max(int(codes.max()), int(local.max())) + 2, -1)
        number[local] = np.arange(len(ids))
        codes = number[codes]  # -1 finds the last entry, which is -1
        at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        # Sorted by their ids, neighbouring rows are alike and take less room when stored and moved.
        distinct, code, n = np.unique(codes[at] * len(ids) + codes[at + 1], return_inverse=True, return_counts=True)
        places = np.full(len(codes), -1)
        places[at] = code
        keys = {"a": pa.array(ids[distinct // len(ids)]), "b": pa.array(ids[distinct % len(ids)])}
        return pa.Table.from_batches(_rows(rows[0]["block"], places, n, **keys), pa_schema)

    pa_schema = pa.schema(
        [("block", pa.int64()), ("places", pa.binary()), ("local", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]
    )
    return places.groupBy("block").cogroup(frequent.select(F.shiftright("place", LIST_BITS).alias("block"), "place", "id").groupBy("block")).applyInArrow(join, PAIRS)


def _frequent(phrases: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Phrases found ``least`` times or more in all blocks, with that number ``f`` and an ``id``.

    There is a row for each block that holds the phrase; ``place`` tells the block and the place in its list.
    """
    same = Window.partitionBy(*keys)
    rows = phrases.select((F.shiftleft("block", LIST_BITS) + F.col("local")).alias("place"), *keys, "n")
    counted = rows.select("place", *keys, F.sum("n").over(same).alias("f"), F.min("place").over(same).alias("id"))
    return counted.where(F.col("f") >= least)


def _pair_lists(pairs: DataFrame, lists: int) -> DataFrame:
    """``place``, ``a``, ``b`` and ``n`` of all pairs, dealt to ``lists`` lists by ``a`` and ``b``."""

    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = np.stack([column.to_numpy() for column in pa.Table.from_batches(batches).columns])
        number = (mix64(rows[1].astype(np.uint64) ^ mix64(rows[2].astype(np.uint64))) % np.uint64(lists)).astype(np.int64)
        order = np.argsort(number, kind="stable")
        rows, (number, first) = rows[:, order], np.unique(number[order], return_index=True)
        packed = []
        for part in np.split(rows, first[1:], axis=1):
            part[:2, 1:] = np.diff(part[:2])  # both mostly rise, in small steps
            packed.append(_pack(part.ravel()))
        sizes = np.diff(np.append(first, rows.shape[1]))
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(sizes), pa.array(packed, pa.binary())], names=["list", "size", "packed"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= LIST_ROWS:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    place = F.shiftleft("block", LIST_BITS) + F.col("local")
    return pairs.select(place.alias("place"), "a", "b", "n").mapInArrow(deal, LISTS)


def _frequent_pairs(pairs: DataFrame, least: int) -> DataFrame:
    """Like ``_frequent``, for phrases known by two numbers."""

    def count(found: pa.Table) -> pa.Table:
        parts = [_unpack(row["packed"], 4 * row["size"], np.int64).reshape(4, -1) for row in found.to_pylist()]
        rows = np.concatenate([np.concatenate([np.cumsum(part[:2], axis=1), part[2:]]) for part in parts], axis=1)
        place, a, b, n = rows[:, np.lexsort((rows[2], rows[1]))]
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        copies = np.diff(np.append(first, len(a)))
        f, ids = (np.repeat(x, copies) for x in (np.add.reduceat(n, first), np.minimum.reduceat(place, first)))
        often = f >= least
        return pa.table({name: x[often] for name, x in (("place", place), ("a", a), ("b", b), ("f", f), ("id", ids))})

    lists = pairs.count() // LIST_ROWS + 1
    return _pair_lists(pairs, lists).repartition(lists, "list").groupBy("list").applyInArrow(count, FREQUENT)


def _once(frequent: DataFrame) -> DataFrame:
    """Each frequent phrase once: the row of the block that gave it its id."""
    return frequent.where(F.col("id") == F.col("place")).drop("place")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read again; what was shuffled for them is given up."""
    # The second version of the format stores rising numbers as their differences.
    rows.write.option("compression", "zstd").option("parquet.writer.version", "v2").parquet(path)
    stored = rows.sparkSession.read.parquet(path)  # Spark holds on to its last job, which is now this one
    release_shuffles(rows.sparkSession)
    return stored


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, list[DataFrame]]:
    """Words of each language (``lang``, ``n``), and frequent phrases of 1 to ``longest`` words.

    Each phrase has ``id``, ``lang``, ``phrase``, ``f`` and the counts of its first and
    last 1, 2, ... words (``heads``, ``tails``); those of two words or more also have the
    ids ``a`` and ``b`` of what is left without the last and without the first word.
    """
    spark, root = docs.sparkSession, job_dir(docs.sparkSession, "phrases")
    relation, by_length, total = _word_relation(docs), [], None
    for length in range(1, longest + 1):
        relation = _stored(relation, os.path.join(root, f"occurrences-{length}"))
        phrases = relation.where("n is not null")
        if length == 1:
            total = phrases.groupBy("lang").agg(F.sum("n").alias("n"))
        frequent = _frequent(phrases, ["lang", "word"], least) if length == 1 else _frequent_pairs(phrases, least)
        frequent = _stored(frequent, os.path.join(root, f"frequent-{length}"))
        counts = F.array("f")
        if length == 1:
            found = _once(frequent).select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "f", counts.alias("heads"), counts.alias("tails"))
        else:
            first = by_length[-1].select(F.col("id").alias("a"), "lang", F.col("phrase").alias("start"), "heads")
            rest = by_length[-1].select(F.col("id").alias("b"), "last", "tails")
            found = (
                _once(frequent)
                .join(first, "a")
                .join(rest, "b")
                .select(
                    "id", "a", "b", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "f",
                    F.concat("heads", counts).alias("heads"), F.concat("tails", counts).alias("tails"),
                )
            )
        path = os.path.join(root, f"phrases-{length}")
        found.write.parquet(path)
        by_length.append(spark.read.parquet(path))
        if length < longest:
            places = relation.where("places is not null").select("block", "places", "local")
            relation = _longer(places, frequent)
    return total, by_length


def _weakest_cut(length: int) -> Column:
    """The cut with the lowest score (ties: the earliest): ``score``, ``k``, ``l``, ``r``."""
    exact = lambda c: c.cast("decimal(20,0)")
    cuts = []
    for k in range(1, length):
        left, right = F.element_at("heads", k), F.element_at("tails", length - k)
        score = F.call_function("div", exact(F.col("f")) * F.lit(2_000_000).cast("decimal(7,0)"), exact(left) + exact(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language, by how closely their parts belong together.

    ``docs`` has ``text`` and ``lang``. A null text is empty; a null language is
    ``und``. Phrases have 2 to ``longest`` words and occur ``least`` times or more. Those
    that stand in a longer one in ``covered`` percent of cases or more are left out.
    Repeated rows count as often as they are there. Without such phrases there are no rows.
    """
    total, by_length = frequent_phrases(docs, longest, least)
    scored = []
    for length in range(2, longest + 1):
        found = by_length[length - 1]
        if length < longest:
            # What lies in a phrase two words longer also lies in one between them, at least as frequent.
            parts = by_length[length].select(F.explode(F.array("a", "b")).alias("id"), F.col("f").alias("around"))
            found = found.join(parts.groupBy("id").agg(F.max("around").alias("around")), "id", "left")
            found = found.where(F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("f").cast("decimal(20,0)") * covered))
        scored.append(found.select("lang", "phrase", F.col("f").alias("a"), _weakest_cut(length).alias("cut")))
    every = scored[0]
    for more in scored[1:]:
        every = every.union(more)
    every = every.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in each language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
