"""The article of every web page, without what the site puts around it.

Markup names most of a page's frame: menus, forms, scripts, adverts (see
``page_lines``). What it does not name shows in comparison. Pages of a host are
ordered by URL path, so that neighbours come from the same template, and each page
is compared with the nearest ones on both sides: their lines are aligned by a
longest common subsequence. Lines that pages with different texts share belong to
the site and go.

Copies of one text share all of it, so a neighbour that shares most prose of a page
says nothing about its frame. Inside an article or main element, where the frame is
the exception, a line goes only if at least three neighbours say so and none differs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm.page_lines import OUTSIDE, page_lines
from hindcast.session import job_dir

# Neighbours on each side, and pages compared in one piece of work.
NEIGHBOURS = 4
PAGES = 512
# Shorter lines (in characters) may be a heading or a menu and are no prose.
PROSE = 80
ROW_BITS = 33  # of monotonically_increasing_id: the row above its partition

LINES = "page_id long, print long, host string, path string, inside boolean, codes array<long>, lengths array<int>"
GONE = "page_id long, print long, gone array<int>"


def common_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of a longest common subsequence.

    Each row of the usual table is one integer, whose zero bits say where the
    length of the subsequence grows; a row costs a few operations on it.
    """
    shared = set(a) & set(b)
    left, right = ([i for i, x in enumerate(side) if x in shared] for side in (a, b))
    where: dict = {}
    for bit, i in enumerate(left):
        where[a[i]] = where.get(a[i], 0) | 1 << bit
    full = (1 << len(left)) - 1
    rows = [full]
    for j in right:
        row = rows[-1]
        match = row & where[b[j]]
        rows.append(((row + match) | (row - match)) & full)
    pairs, i, j = [], len(left) - 1, len(right)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            pairs.append((left[i], right[j - 1]))
            i, j = i - 1, j - 1
    return pairs[::-1]


def is_copy(codes: list, lengths: list, shared: set) -> bool:
    """Whether the lines at ``shared`` hold most prose of a page; all its lines if it has no prose."""
    prose = [i for i, n in enumerate(lengths) if n >= PROSE]
    if not prose:
        return len(shared) == len(codes)
    return 2 * sum(lengths[i] for i in prose if i in shared) > sum(lengths[i] for i in prose)


def frame_lines(pages: list[tuple]) -> list[list[int]]:
    """For consecutive pages (host, inside, codes, lengths): the lines that belong to the site."""
    votes = [[0] * len(codes) for _, _, codes, _ in pages]
    compared = [0] * len(pages)
    for i, (host, _, codes, lengths) in enumerate(pages):
        for j in range(i + 1, min(i + 1 + NEIGHBOURS, len(pages))):
            other, _, other_codes, other_lengths = pages[j]
            if other != host or not codes or not other_codes:
                continue
            pairs = common_lines(codes, other_codes)
            here, there = {x for x, _ in pairs}, {y for _, y in pairs}
            if is_copy(codes, lengths, here) or is_copy(other_codes, other_lengths, there):
                continue
            for page, lines in ((i, here), (j, there)):
                compared[page] += 1
                for line in lines:
                    votes[page][line] += 1
    return [
        [line for line, n in enumerate(found) if (n == all_ and n >= 3 if inside else 2 * n > all_)]
        for found, all_, (_, inside, _, _) in zip(votes, compared, pages)
    ]


def _line_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside, codes, lengths = [], [], []
        for html in batch.column("html"):
            lines = page_lines(html.as_py())
            inside.append(bool(lines) and lines[0].zone != OUTSIDE)
            codes.append([int.from_bytes(blake2b(line.text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) for line in lines])
            lengths.append([len(line.text) for line in lines])
        found = [pa.array(inside, pa.bool_()), pa.array(codes, pa.list_(pa.int64())), pa.array(lengths, pa.list_(pa.int32()))]
        names = ["page_id", "print", "host", "path"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *found], names=[*names, "inside", "codes", "lengths"])


def _site_lines(pages: DataFrame) -> DataFrame:
    """Numbers of the lines that each page (``page_id``, ``print``) shares with its neighbours' frame."""
    spark = pages.sparkSession
    order = ["host", "path", "page_id", "print"]
    path = os.path.join(job_dir(spark, "pages"), "in-order")
    lines = pages.mapInArrow(_line_codes, LINES).where(F.size("codes") > 0)
    lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("place", ROW_BITS))
    # One number for each part of the ordered table: how many rows are before it.
    sizes = sorted(placed.groupBy("part").count().collect())
    starts = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    before = spark.createDataFrame([(r["part"], at) for r, at in zip(sizes, starts)], "part long, start long")
    at = F.col("start") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    # Pages near the edge of a piece of work are also shown to the next one.
    group = lambda shift: F.floor((F.col("at") + shift) / PAGES)
    groups = F.array_distinct(F.array(group(-NEIGHBOURS), group(0), group(NEIGHBOURS)))
    work = placed.join(F.broadcast(before), "part").withColumn("at", at).withColumn("group", F.explode(groups))

    def compare(table: pa.Table) -> pa.Table:
        rows = table.sort_by("at").to_pylist()
        gone = frame_lines([(r["host"], r["inside"], r["codes"], r["lengths"]) for r in rows])
        own = [(r["page_id"], r["print"], lines) for r, lines in zip(rows, gone) if lines and r["at"] // PAGES == r["group"]]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
        columns = [pa.array([row[k] for row in own], kind) for k, kind in enumerate(kinds)]
        return pa.Table.from_arrays(columns, names=["page_id", "print", "gone"])

    return work.groupBy("group").applyInArrow(compare, GONE).dropDuplicates(["page_id", "print"])


def article_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (lines of the article, apart by line feeds) and ``n_chars`` of every page.

    A page without HTML or without an article has an empty text. Pages without a
    URL count as one host. Repeated rows are returned as often as they are there.
    """
    address = F.coalesce("url", F.lit(""))
    part = lambda k: F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", k))
    pages = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("print"))
    gone = _site_lines(pages.select("page_id", "print", part(1).alias("host"), part(2).alias("path"), "html"))
    gone = gone.select(F.col("page_id").alias("id"), F.col("print").alias("mark"), "gone")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, out in zip(batch.column("html"), batch.column("gone")):
                skip = set(out.as_py() or ())
                texts.append("\n".join(line.text for i, line in enumerate(page_lines(html.as_py())) if i not in skip))
            length = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), length], names=["page_id", "url", "text", "n_chars"]
            )

    same = pages["page_id"].eqNullSafe(gone["id"]) & (pages["print"] == gone["mark"])
    return pages.join(gone, same, "left").select("page_id", "url", "html", "gone").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return article_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
