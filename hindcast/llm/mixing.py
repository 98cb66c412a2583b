"""Mix sources to target weights by Pareto order sampling.

Every source gets a share of the words by its weight. Where a share is more
than the source holds, all its documents are repeated whole as often as they
surely fit; the rest is sampled. Each document draws a random number, and
documents are taken in order of random odds divided by inclusion odds until
the words still wanted are reached, so samples have a fixed size and documents
may have unequal chances. Random numbers are hashes of the document's id: a
rerun takes the same documents.

The order within a source is cut without sorting the source: documents fall
into fine bins of the order, bin totals tell which bin holds the cut, and only
that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hindcast.llm.keys import with_keys
from hindcast.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BINS = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words wanted of each source.

    ``sources`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes. A target stops at ``most`` times the source's size; what is left
    over is shared again by weight until no target is above. Without words all
    targets are 0.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    # Sources reach their limit in order of limit per weight. ``level`` is what
    # a unit of weight gets once all sources before this one are full.
    limit = F.col("source_size") * most
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = weighed.withColumn("level", words_left / weight_left)
    open_level = F.max(F.when(limit / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(open_level, F.lit(0.0)) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def _random(seed: int) -> Column:
    """A number strictly between 0 and 1 for each doc_id."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)


def mix_sizes(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sized`` has ``doc_id``, ``source``, ``size`` (words) and, if documents
    shall have unequal chances, ``chance``: a positive relative weight. Adds
    ``source_size``, ``target`` (of the source) and ``copies`` (0 to 3).
    Documents without words are never taken. Rows of equal ``doc_id`` draw the
    same random number. ``sized`` is read several times.
    """
    if "chance" not in sized.columns:
        sized = sized.withColumn("chance", F.lit(1.0))
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("chance")).alias("weighed_size")
    )
    targets = source_targets(sources.select("source", "source_size"), weights).alias("t")
    targets = targets.join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        F.col("t.source").alias("of_source"), "t.source_size", "target", "weighed_size"
    )
    expected = F.least(F.lit(float(MOST_COPIES)), F.col("target") * F.col("chance") / F.col("weighed_size"))
    part = F.col("expected") - F.col("whole")
    odds = (F.col("random") / (1 - F.col("random"))) * ((1 - part) / part)
    drawn = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("expected") + 1e-9))
        .withColumn("random", _random(seed))
        .withColumn("order", F.when(part > 1e-9, odds / (1 + odds)))
        .withColumn("bin", F.floor(F.col("order") * BINS))
        .drop("of_source", "weighed_size", "expected", "random", "chance")
    )
    bins = drawn.groupBy("source", "bin").agg(
        F.sum("size").alias("bin_size"), F.sum(F.col("size") * F.col("whole")).alias("sure"), F.first("target").alias("goal")
    )
    own = Window.partitionBy("source")
    upto = own.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    in_order = F.when(F.col("bin").isNotNull(), F.col("bin_size")).otherwise(0)
    cut = (
        bins.withColumn("wanted", F.col("goal") - F.sum("sure").over(own))
        .withColumn("before", F.coalesce(F.sum(in_order).over(upto), F.lit(0)))
        .where("bin is not null and before < wanted and before + bin_size >= wanted")
        .select(F.col("source").alias("of_source"), F.col("bin").alias("cut_bin"), F.col("wanted") - F.col("before"))
        .toDF("of_source", "cut_bin", "wanted")
    )
    placed = drawn.join(cut, F.col("source").eqNullSafe(F.col("of_source")), "left")
    inside = placed.where("bin = cut_bin")
    first = Window.partitionBy("source").orderBy("order", "doc_id", "size")
    # The document at the cut is taken if that comes nearer to the target.
    reached = F.sum("size").over(first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    inside = inside.withColumn("extra", (reached <= F.col("wanted")).cast("int"))
    # Without a cut, what is wanted is either nothing or all there is.
    outside = placed.where("not (bin <=> cut_bin) or bin is null").withColumn(
        "extra", F.when(F.col("bin").isNull(), 0).otherwise((F.col("bin") < F.col("cut_bin")).cast("int"))
    )
    both = inside.unionByName(outside)
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")
    return both.select(*[c for c in sized.columns if c != "chance"], "source_size", "target", copies.alias("copies"))


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text (null: 0), kept in the shared folder."""
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).checkpoint()


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    A document that is not taken is left out. Repeated rows count as one document.
    """
    rows, unique = with_keys(docs)
    rows = rows if unique else rows.dropDuplicates(["doc_id"])
    taken = mix_sizes(count_words(rows.select("doc_id", "text", "row.source"))).where("copies > 0")
    taken = taken.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return rows.join(taken, "doc_id").select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix_sizes(count_words(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
