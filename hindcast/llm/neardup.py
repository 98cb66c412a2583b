"""Groups of documents that say nearly the same.

Documents are compared by their sets of five-word shingles; two are linked
when they share at least 75 of 100 shingles of both together. Groups are the
connected documents.

1. Each set is summed up by a sketch: for every register the smallest of the
   set's random values, on an exponential scale. Equal registers are as likely
   as shared shingles.
2. Documents with equal sets form a class; only its smallest id goes on.
3. Documents that agree in any band of registers are candidates. Each band's
   bucket is split by set size, and its members are paired with the smallest
   id of each size near their own, the pivots, never all with all. Thus long
   pages do not stand between short ones that hold the same notice. The
   likelihood of both sketches sorts out chance meetings, the full sets decide.
4. In a bucket, two members may be linked with each other but not with a
   pivot. Such members lie in one neighbourhood: documents that share at least
   half of their shingles with a pivot. Where a neighbourhood is not yet one
   group, its smaller groups are compared with all its documents, full sets in
   blocks of bounded size, so that no such link is lost.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm.components import components
from hindcast.llm.keys import with_keys, without_ids
from hindcast.llm.words import LOWER, Block, find_words, hash_runs, mix64, text_blocks, window_hashes
from hindcast.session import job_dir, release_shuffles

WIDTH = 5
BANDS, ROWS = 42, 6
REGISTERS = BANDS * ROWS
# Neighbouring register values differ by this factor in the minima they stand for.
BASE = 1.001
# Sets of one size class differ by less than this factor; linked sets differ by its square at most.
SIZE_STEP = (4 / 3) ** 0.5
# Candidates with a smaller estimate are not compared: five standard errors below one half.
LEAST_ESTIMATE = 0.35
MEMBER_BLOCK, QUERY_BLOCK = 2_048, 512

FACTORS = (mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
SHIFTS = (mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, and where each text begins.

    Letters A-Z are lower-cased. A text with fewer than five words has them
    all as its one shingle; a text without words has none.
    """
    words = find_words(block)
    hashes = hash_runs(LOWER[block.data], words.start, words.end)
    n_words = np.bincount(words.text, minlength=len(block))
    windows = window_hashes(hashes, WIDTH)
    text = words.text[: len(windows)]
    whole = text == words.text[WIDTH - 1 :][: len(windows)]
    text, windows = text[whole], windows[whole]
    first = np.cumsum(n_words) - n_words
    short = np.flatnonzero((n_words > 0) & (n_words < WIDTH))
    single = np.array([window_hashes(hashes[first[t] : first[t] + n_words[t]], n_words[t])[0] for t in short], np.uint64)
    text = np.concatenate([text, short])
    windows = np.concatenate([windows, single])
    order = np.lexsort((windows, text))
    text, windows = text[order], windows[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (windows[1:] != windows[:-1])
    return windows[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def sketch(shingles: np.ndarray) -> bytes:
    """Registers of a non-empty set: 16-bit values, low byte first."""
    seeds = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(seeds), 512):
        values = seeds[at : at + 512, None] * FACTORS + SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    minima = -np.log1p(-(least + 0.5) / 2**32)  # exponentially distributed
    return np.clip(np.floor(40_000 - np.log(minima * 2**20) / np.log(BASE)), 0, 65_535).astype("<u2").tobytes()


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest share of common shingles, from registers (one row each) and set sizes.

    With u and v the sets' parts of both sizes together, a register is equal,
    larger in ``a`` or larger in ``b`` with chances J, u - vJ and v - uJ.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    equal, more = (a == b).sum(axis=1), (a > b).sum(axis=1)
    less = a.shape[1] - equal - more
    middle = (u * u + v * v) * equal + v * v * more + u * u * less
    root = np.sqrt(np.maximum(middle**2 - 4 * (u * v) ** 2 * a.shape[1] * equal, 0))
    return (middle - root) / (2 * u * v * a.shape[1])


def summarize(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``registers`` and ``shingles`` (32 bits each)."""

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                shingles, at = shingle_sets(block)
                sets = [shingles[a:b] for a, b in zip(at, at[1:])]
                sums = np.stack([np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (shingles, mix64(shingles))])
                same = (sums[:, at[1:]] - sums[:, at[:-1]]).T.copy()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.array(np.diff(at).astype(np.int64)),
                        pa.array([x.tobytes() for x in same], pa.binary()),
                        pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([np.unique(s.astype(np.uint32)).tobytes() for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "same", "registers", "shingles"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        summarize_batches, "doc_id long, n_shingles long, same binary, registers binary, shingles binary"
    )


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents of like size that agree in a band; one of them is a pivot of the band's bucket.

    Linked sets lie at most two size classes apart, so each member meets the
    pivots of its own class and of the next two: any two linked members have one in common.
    """
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * 2 * ROWS + 1, F.lit(2 * ROWS))),
    )
    size = F.floor(F.log("n_shingles") / math.log(SIZE_STEP)).cast("int")
    members = sketches.select(F.col("doc_id").alias("id"), size.alias("size"), F.explode(band).alias("band"))
    ends = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = members.join(ends.select("band"), "band")
    pivots = members.groupBy("band", "size").agg(F.min("id").alias("pivot"))
    pivots = pivots.select("band", "pivot", F.explode(F.sequence(F.col("size") - 2, F.col("size"))).alias("size"))
    paired = members.join(pivots, ["band", "size"]).where("id != pivot")
    return paired.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def compare_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a``, ``b``, ``common`` and ``together`` (shingles in both, in any) of pairs that are not chance meetings."""
    side = lambda s: sketches.select(*[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n_shingles", "registers", "shingles")])
    likely = pairs.join(side("a"), F.col("a") == F.col("doc_id_a")).join(side("b"), F.col("b") == F.col("doc_id_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b, size_a, size_b = (batch.column(k).to_numpy() for k in range(4))
            registers = [np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(len(batch), -1) for k in (4, 5)]
            at = np.flatnonzero(estimate_similarity(*registers, size_a, size_b) >= LEAST_ESTIMATE)
            common = np.array(
                [
                    len(np.intersect1d(*(np.frombuffer(batch.column(k)[i].as_buffer(), np.uint32) for k in (6, 7)), assume_unique=True))
                    for i in at.tolist()
                ],
                np.int64,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (a[at], b[at], common, size_a[at] + size_b[at] - common)],
                names=["a", "b", "common", "together"],
            )

    columns = ["a", "b", "n_shingles_a", "n_shingles_b", "registers_a", "registers_b", "shingles_a", "shingles_b"]
    return likely.select(*columns).mapInArrow(compare, "a long, b long, common long, together long")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each left set shares with each right one."""
    flat = [np.concatenate(x) for x in (left, right)]
    shared = np.intersect1d(*flat)
    out = np.zeros((len(left), len(right)), np.float32)
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right)]
    place = [np.searchsorted(shared, f) for f in flat]
    known = [np.append(shared, 0)[p] == f if len(shared) else np.zeros(len(f), bool) for p, f in zip(place, flat)]
    for at in range(0, len(shared), 4_096):
        marks = []
        for x, r, p, k in zip((left, right), rows, place, known):
            inside = k & (p >= at) & (p < at + 4_096)
            mark = np.zeros((len(x), min(4_096, len(shared) - at)), np.float32)
            mark[r[inside], p[inside] - at] = 1
            marks.append(mark)
        out += marks[0] @ marks[1].T
    return out


def links_inside(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links between different groups of one neighbourhood.

    ``members`` has ``id``, ``near`` (the neighbourhood) and ``component``. The
    largest group of each neighbourhood is compared with the others, and these
    with each other. Each document gets one link to every group it meets in a block.
    """
    sizes = members.groupBy("near", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("near").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("groups")
    )
    open_ones = members.join(largest.where("groups > 1"), "near")
    full = open_ones.join(sketches.select(F.col("doc_id").alias("id"), "n_shingles", "shingles"), "id")
    entry = F.struct("id", "component", "n_shingles", "shingles")

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / size))
        return rows.groupBy("near", part.alias(f"{name}_part")).agg(F.collect_list(entry).alias(name))

    queries = blocks(full.where("component != main"), QUERY_BLOCK, "queries")
    work = queries.join(blocks(full, MEMBER_BLOCK, "others"), "near").repartition("near", "queries_part", "others_part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                (id_a, group_a, n_a, sets_a), (id_b, group_b, n_b, sets_b) = (
                    [
                        *(x.values.field(k).to_numpy() for k in range(3)),
                        [np.frombuffer(s.as_buffer(), np.uint32) for s in x.values.field(3)],
                    ]
                    for x in pair
                )
                common = _overlaps(sets_a, sets_b)
                together = n_a[:, None] + n_b[None, :] - common
                a, b = np.nonzero((100 * common >= 75 * together) & (group_a[:, None] != group_b[None, :]))
                _, first = np.unique(np.stack([a, group_b[b]]), axis=1, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(id_a[a[first]]), pa.array(id_b[b[first]])], names=["a", "b"])

    return work.select("queries", "others").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id of its group) of every document.

    ``doc_id`` (long) must not be null. A text that is null, empty or without
    words has no shingles and is a group of its own. Rows of equal id are one
    document of which either text may be seen; each row is returned.
    """
    spark = docs.sparkSession
    root = job_dir(spark, "near-duplicates")
    summarize(docs).write.option("compression", "lz4").parquet(os.path.join(root, "sketches"))
    all_sketches = spark.read.parquet(os.path.join(root, "sketches"))
    some = all_sketches.where("n_shingles > 0")
    classes = some.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("first"))
    sketches = some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # Each step is stored before the next one moves the sets, so that the disk holds the shuffles of one at a time.
    pairs = candidate_pairs(sketches).checkpoint()
    release_shuffles(spark)
    compared = compare_pairs(pairs, sketches).checkpoint()
    release_shuffles(spark)
    links = compared.where("100 * common >= 75 * together").select("a", "b")
    near = components(compared.where("2 * common >= together").select("a", "b"))
    found = components(links)
    members = near.withColumnRenamed("component", "near").join(found, "id", "left").select(
        "id", "near", F.coalesce("component", "id").alias("component")
    )
    more = links_inside(members, sketches).checkpoint()
    release_shuffles(spark)
    if not more.isEmpty():
        found = components(found.select("id", "component").union(more))

    of_class = classes.join(found, F.col("first") == F.col("id"), "left").select(
        F.col("n_shingles").alias("n"), F.col("same").alias("key"), F.coalesce("component", "first").alias("component_id")
    )
    rows = all_sketches.select("doc_id", "n_shingles", "same")
    return rows.join(of_class, (F.col("n_shingles") == F.col("n")) & (F.col("same") == F.col("key")), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest key, with all its columns; of repeated rows one stays."""
    rows, unique = with_keys(docs)
    # Ids are stored before the texts move, so that the disk has to hold one of the two at a time.
    gone = near_duplicate_groups(rows).where("doc_id != component_id").select("doc_id").checkpoint()
    release_shuffles(docs.sparkSession)
    found = without_ids(rows, gone)
    return (found if unique else found.dropDuplicates(["doc_id"])).select("row.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
