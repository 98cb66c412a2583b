"""A language model over bytes: context-tree weighting.

The next byte is predicted bit by bit. For every context, the last 0 to 5
bytes, and every prefix of the next byte's bits, the zeros and ones that
followed in the training texts are counted. Each node of this tree gives a
Krichevsky-Trofimov estimate, and weights learned with it mix the estimates of
all depths along a context.

All contexts of the corpus count, however rare, so the tree grows with it and
is never held in one place:

1. Texts are dealt into groups of bounded size. Each group lists its distinct
   bytes in context, filed by the last ``TOP + 1`` bytes of the context.
2. All that lies below such a context is one part of the tree. Parts are weighed
   on their own; only the nodes of contexts up to ``TOP`` bytes, whose number the
   alphabet limits, are put together on the driver.
3. Each part answers the groups that asked, and the texts meet these answers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm.words import LOWER, Block, find_words, hash_runs, mix64, text_blocks
from hindcast.session import job_dir

DEPTH = 5
# Contexts up to this length are weighed on the driver.
TOP = 2
PARTS = 1024
GROUP_BYTES = 32 << 20
# Words more frequent than this part of all are known to every task.
COMMON = 1 << 17
END = 10  # the line feed that closes a text
END_WORD = 1


def normalize(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text in lower case (A-Z), single spaces between them, and an end.

    Returns the bytes, where each text begins (with the end of all), the
    hashes of the words and the number of the text of each word.
    """
    w = find_words(block)
    data = LOWER[block.data]
    hashes = hash_runs(data, w.start, w.end).view(np.int64)
    size = w.end - w.start
    last = np.ones(len(w), bool)
    last[:-1] = w.text[1:] != w.text[:-1]
    n_words = np.bincount(w.text, minlength=len(block))
    length = np.bincount(w.text, size + 1, len(block)).astype(np.int64) + (n_words == 0)
    first = np.concatenate([[0], np.cumsum(length)])
    out = np.full(int(first[-1]), END, np.uint8)
    empty_before = np.cumsum(n_words == 0)[w.text]
    begin = np.cumsum(size + 1) - size - 1 + empty_before
    out[(begin + size)[~last]] = 0x20
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[place + np.repeat(begin, size)] = data[place + np.repeat(w.start, size)]
    return out, first, hashes, w.text


def grams(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each byte with its context as one number, the byte itself lowest. Ends stand before a text."""
    start = np.repeat(first[:-1], np.diff(first))
    code = np.zeros(len(data), np.int64)
    place = np.arange(len(data))
    for k in range(DEPTH + 1):
        before = np.where(place - k >= start, data[np.maximum(place - k, 0)], END)
        code |= before.astype(np.int64) << (8 * k)
    return code


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x)
    for k in range(1, 7):
        shift = shift + np.log(x + k)
    x = x + 7
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return place, (keys[place] == wanted) if len(keys) else np.zeros(len(wanted), bool)


Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def weigh(nodes: Nodes | tuple, deepest: int, least: int) -> tuple[list[Level], Nodes]:
    """Weights of the estimates of contexts from ``deepest`` to ``least`` bytes, deepest first.

    ``nodes`` are the deepest ones: key, zeros, ones, and the logarithm of what
    longer contexts make of these bits (None if there are none). A level holds
    each node's parent, zeros, ones, and weight of its own estimate. The parents
    of the last level are returned in the form of ``nodes``.
    """
    key, zeros, ones, below = nodes
    levels = []
    for depth in range(deepest, least - 1, -1):
        here = weighted = _log_kt(zeros, ones)
        own = np.ones(len(key))
        if below is not None:
            weighted = np.logaddexp(here, below) - np.log(2)
            own = np.exp(here - np.log(2) - weighted)
        # A parent's context lacks the oldest byte.
        key, parent = np.unique(key & (1 << 8 * depth) - 1, return_inverse=True)
        levels.append((parent, zeros, ones, own))
        zeros, ones, below = (np.bincount(parent, x, len(key)) for x in (zeros, ones, weighted))
    return levels, (key, zeros, ones, below)


def mix(levels: list[Level], state: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Carry ``state`` from the parents of the last level to the nodes of the first.

    A state is the weight left for longer contexts, the chance of a one mixed so
    far, and the estimate of the longest context seen.
    """
    for parent, zeros, ones, own in reversed(levels):
        left, mixed, chance = (x[parent] for x in state)
        seen = zeros + ones > 0
        # Where a longer context was never seen, the last one that was speaks for it.
        chance = np.where(seen, (ones + 0.5) / (zeros + ones + 1), chance)
        share = np.where(seen, own, 1.0)
        state = left * (1 - share), mixed + left * share * chance, chance
    return state


def weigh_part(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[Level], Nodes]:
    """The part of the tree with these distinct codes: node of each bit of each code, levels, and nodes above."""
    byte, context = codes & 255, codes >> 8 << 8
    keys = np.concatenate([context | (256 | byte) >> (8 - j) for j in range(8)])
    key, place = np.unique(keys, return_inverse=True)
    ones = np.concatenate([counts * (byte >> (7 - j) & 1) for j in range(8)])
    ones, total = (np.bincount(place, x, len(key)) for x in (ones, np.tile(counts, 8)))
    return place, *weigh((key, total - ones, ones, None), DEPTH, TOP + 1)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    coded = pa.array(keys).dictionary_encode()
    found = coded.dictionary.to_numpy()
    return found, np.bincount(coded.indices.to_numpy(), counts, len(found)).astype(np.int64)


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between ``ends``, which begin with 0."""
    values = np.ascontiguousarray(values)
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def deal_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``learn`` with a number for each ``row`` and for its ``group`` of texts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in text_blocks(batch.column(1), GROUP_BYTES):
                n = len(block)
                numbers = [pa.array(np.full(n, row)), pa.array(np.arange(row, row + n))]
                columns = batch.slice(block.first, n).columns
                yield pa.RecordBatch.from_arrays([*numbers, *columns], names=["group", "row", "doc_id", "text", "learn"])
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    learn = F.coalesce(training, F.lit(False)).alias("learn")
    return docs.select("doc_id", "text", learn).mapInArrow(deal, f"group long, row long, doc_id {kind}, text string, learn boolean")


def gather_counts(texts: DataFrame) -> DataFrame:
    """Counts of the texts to learn from, for each group.

    Rows with ``part`` -1 have the hash of a word as ``key`` and its count
    ``n``; each text has an end word. Others have the group as ``key`` and its
    distinct ``codes`` of that part of the tree with their ``counts``, which are 0
    where only other texts have them.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "key", "n", "codes", "counts"]
        for batch in batches:
            for group in batch.column(0).unique():
                rows = batch.filter(pc.equal(batch.column(0), group))
                learn = rows.column(2).to_numpy(zero_copy_only=False)
                parts: tuple[list, list] = ([], [])
                for block in text_blocks(rows.column(1)):
                    data, first, words, text = normalize(block)
                    own = learn[block.first : block.first + len(block)]
                    parts[0].append(_counted(grams(data, first), np.repeat(own, np.diff(first))))
                    words = np.append(words[own[text]], np.full(own.sum(), END_WORD))
                    parts[1].append(_counted(words, np.ones(len(words))))
                (codes, counts), (words, n) = (_counted(*(np.concatenate(x) for x in zip(*found))) for found in parts)
                none = pa.nulls(len(words), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(words), -1, np.int32)), pa.array(words), pa.array(n), none, none], names=names
                )
                last = codes >> 8 & (1 << 8 * (TOP + 1)) - 1
                part = (mix64(last.astype(np.uint64)) % np.uint64(PARTS)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                found, begin = np.unique(part[order], return_index=True)
                ends = np.append(begin, len(codes))
                packed = [_packed(x[order], ends) for x in (codes, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), group.as_py())), pa.nulls(len(found), pa.int64()), *packed], names=names
                )

    return texts.select("group", "text", "learn").mapInArrow(gather, "part int, key long, n long, codes binary, counts binary")


def weigh_top(asked: DataFrame) -> tuple[np.ndarray, ...]:
    """Keys and states of all nodes with contexts of ``TOP`` bytes, from the packed rows of ``gather_counts``."""

    def above(table: pa.Table) -> pa.Table:
        codes, counts = _counted(_numbers(table["codes"], np.int64), _numbers(table["counts"], np.int64))
        _, _, nodes = weigh_part(codes, counts)
        return pa.table([pa.array(x) for x in nodes], names=["key", "zeros", "ones", "below"])

    nodes = asked.select("part", "codes", "counts").groupBy("part").applyInArrow(above, "key long, zeros double, ones double, below double")
    summed = nodes.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()
    order = np.argsort(summed["key"].to_numpy())
    key, *rest = (summed[c].to_numpy()[order] for c in ("key", "zeros", "ones", "below"))
    levels, _ = weigh((key, *rest), TOP, 0)
    return key, *mix(levels, (np.ones(1), np.zeros(1), np.full(1, 0.5)))


def byte_chances(asked: DataFrame) -> DataFrame:
    """``group``, ``codes`` and ``values``: log10 probabilities of the bytes in context that each group asked for."""
    top = asked.sparkSession.sparkContext.broadcast(weigh_top(asked))

    def answer(table: pa.Table) -> pa.Table:
        wanted = _numbers(table["codes"], np.int64)
        codes, counts = _counted(wanted, _numbers(table["counts"], np.int64))
        place, levels, (key, *_) = weigh_part(codes, counts)
        keys, *state = top.value
        at = np.searchsorted(keys, key)
        _, one, _ = mix(levels, tuple(x[at] for x in state))
        bits = np.concatenate([codes >> (7 - j) & 1 for j in range(8)])
        value = np.log10(np.where(bits == 1, one[place], 1 - one[place])).reshape(8, -1).sum(axis=0)
        order = np.argsort(codes)
        value = value[order][np.searchsorted(codes[order], wanted)].astype(np.float32)
        ends = np.append(0, np.cumsum([len(x) // 8 for x in table["codes"].to_pylist()]))
        return pa.table([table["key"], table["codes"], _packed(value, ends)], names=["group", "codes", "values"])

    return asked.select("part", "key", "codes", "counts").groupBy("part").applyInArrow(answer, "group long, codes binary, values binary")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every text under a word model and under the context tree.

    ``training`` tells which documents both models learn from. Returns
    ``doc_id``, ``n_tokens`` (words and an end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word frequencies, one added to
    each) and ``score``. A null or empty text has only its end. Without
    training texts all bytes are equally likely.
    """
    spark = docs.sparkSession
    root = job_dir(spark, "language-model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    texts = stored(deal_texts(docs, training), "texts")
    counts = stored(gather_counts(texts), "counts")
    words = stored(counts.where("part = -1").groupBy("key").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = float(np.log10(tokens + distinct + 1))
    common = words.where(F.col("n") * COMMON >= tokens).toArrow()
    order = np.argsort(common.column("key").to_numpy())
    shared = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy()[order] for c in ("key", "n")))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, frequent_n = shared.value
        known, value = _numbers(answers["codes"], np.int64), _numbers(answers["values"], np.float32)
        sort = np.argsort(known)
        known, value = known[sort], value[sort].astype(np.float64)
        rows = rows.combine_chunks()
        found = []
        for block in text_blocks(rows["text"]):
            data, first, hashes, text = normalize(block)
            coded = pa.array(grams(data, first)).dictionary_encode()
            chances = value[np.searchsorted(known, coded.dictionary.to_numpy())][coded.indices.to_numpy()]
            n = len(block)
            hashes, text = np.append(hashes, np.full(n, END_WORD)), np.append(text, np.arange(n))
            at, seen = _find(frequent, hashes)
            sums = np.bincount(text[seen], np.log10(frequent_n[at[seen]] + 1), n) if seen.any() else np.zeros(n)
            order = np.argsort(text[~seen], kind="stable")
            rare = hashes[~seen][order]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[~seen], minlength=n))]).astype(np.int32)
            columns = [
                pa.array(np.bincount(text, minlength=n)),
                pa.array(np.bincount(text[seen], minlength=n)),
                pa.array(sums),
                pa.array(np.add.reduceat(chances, first[:-1])),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)),
            ]
            found.append(pa.table(columns, names=["n_tokens", "n_common", "common_sum", "score", "rare"]))
        scored = pa.concat_tables(found)
        return pa.table([rows["row"], rows["doc_id"], *scored.columns], names=["row", "doc_id", *scored.column_names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, n_common long, common_sum double, score double, rare array<long>"
    answers = byte_chances(counts.where("part >= 0")).groupBy("group")
    rows = texts.select("group", "row", "doc_id", "text").groupBy("group")
    scores = stored(rows.cogroup(answers).applyInArrow(score, schema), "scores")
    # Rarer words meet their counts in a join.
    rare = scores.select("row", F.explode("rare").alias("key")).join(words.where(F.col("n") * COMMON < tokens), "key")
    found = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    base = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * floor
    return scores.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; those whose id's checksum leaves 2 when divided by 7 are not learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
