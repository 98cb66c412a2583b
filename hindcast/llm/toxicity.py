"""Toxicity scores from abusive terms, misspelled ones included, in their context.

The terms are learned from labelled documents: words that stand after many
different words in toxic texts and hardly ever in clean ones. Copies of one
text repeat the same neighbours, so they do not make a term. Where a language
bends its words, the term is their common stem, written with a star.

Misspellings are found with Levenshtein automata. The automata of all terms
run together over the trie of the terms, and the pairs they can reach are the
states of one table; words then walk that table, many at a time. What a hit is
worth depends on the words around it: inside quotation marks a term is more
likely reported than meant. A logistic regression turns the hits of a text
into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm.words import LOWER, Block, find_words, text_blocks
from hindcast.session import shared_dir

TRAINING_ROWS = 20_000
# A term's evidence: log-likelihood ratio, and share of its neighbours seen in toxic texts.
LEAST_EVIDENCE = 15.0
LEAST_SHARE = 0.8
# Terms with fewer letters must match exactly.
LEAST_FUZZY_LETTERS = 5
# Words to each side that are searched for quotation marks.
WINDOW = 8
# Letters of the word beginnings that may become stems.
STEM_LETTERS = (5, 7)
LEAST_STEM_GAIN = 0.7
QUOTED_WORTH = 0.5

IS_LETTER = np.zeros(256, bool)
IS_LETTER[ord("a") : ord("z") + 1] = True
IS_LETTER[0x80:] = True
# Double quotation marks: straight, English, German, French, Japanese.
QUOTES = [mark.encode() for mark in '"“”„‟«»「」']


def quotation_marks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a quotation mark begins at each byte of UTF-8 text, and whether the byte belongs to one."""
    begins, inside = np.zeros((2, len(data)), bool)
    for mark in QUOTES:
        at = np.flatnonzero(data[: len(data) - len(mark) + 1] == mark[0])
        for k, byte in enumerate(mark[1:], 1):
            at = at[data[at + k] == byte]
        begins[at] = True
        for k in range(len(mark)):
            inside[at + k] = True
    return begins, inside


class TermTable:
    """One table for the Levenshtein automata of all terms.

    A state is a set of pairs (trie node, edits so far) with at most one edit.
    ``step[state, byte]`` is the next state, 0 the dead one, 1 the start and 2
    the one where a word has begun with a stem; ``edits[state]`` is 0 for a
    term, 1 for one edit away and 2 for neither.
    """

    STEM = frozenset({(-1, 0)})

    def __init__(self, terms: list[str]) -> None:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, bool] = {}
        stems = set()
        for term in terms:
            node = 0
            for byte in term.rstrip("*").encode():
                if byte not in children[node]:
                    children.append({})
                    children[node][byte] = len(children) - 1
                node = children[node][byte]
            if term.endswith("*"):
                stems.add(node)
            else:
                ends[node] = len(term) >= LEAST_FUZZY_LETTERS

        # Only terms that may be misspelled lend their nodes to inexact matches.
        fuzzy = set()
        for term in terms:
            if len(term) >= LEAST_FUZZY_LETTERS and not term.endswith("*"):
                node = 0
                fuzzy.add(node)
                for byte in term.encode():
                    node = children[node][byte]
                    fuzzy.add(node)

        def with_skips(pairs: set[tuple[int, int]]) -> frozenset:
            """Add the pairs reached by leaving out a letter of a term."""
            if any(n in stems and e == 0 for n, e in pairs):
                return self.STEM
            more = {(c, 1) for n, e in pairs if e == 0 for c in children[n].values() if c in fuzzy}
            found = pairs | more
            return frozenset((n, e) for n, e in found if e == 0 or (n, 0) not in found)

        letters = sorted({b for c in children for b in c})
        start = with_skips({(0, 0)})
        numbers = {frozenset(): 0, start: 1, self.STEM: 2}
        rows, todo = [np.zeros(256, np.int32)], [start, self.STEM]
        for state in todo:
            def after(byte: int) -> int:
                if state == self.STEM:
                    return 2
                exact = {(children[n][byte], e) for n, e in state if byte in children[n]}
                changed = {(c, 1) for n, e in state if e == 0 for c in children[n].values() if c in fuzzy}
                added = {(n, 1) for n, e in state if e == 0 and n in fuzzy}
                following = with_skips(exact | changed | added)
                if following not in numbers:
                    numbers[following] = len(numbers)
                    todo.append(following)
                return numbers[following]

            row = np.full(256, after(-1), np.int32)  # a byte of no term
            for byte in letters:
                row[byte] = after(byte)
            rows.append(row)
        self.step = np.stack(rows)
        self.edits = np.full(len(rows), 2, np.int8)
        for state, number in numbers.items():
            hits = [e for n, e in state if n in ends and (e == 0 or ends[n])]
            self.edits[number] = min(hits, default=2)
        self.edits[2] = 0
        self.longest = max((len(t.encode()) for t in terms), default=0) + 1

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Edits between each run of bytes and the nearest term: 0, 1, or 2 for more."""
        out = np.full(len(start), 2, np.int8)
        at = np.flatnonzero(end > start)
        state = np.ones(len(at), np.int32)
        for k in range(self.longest):
            done = end[at] - start[at] == k
            out[at[done]] = self.edits[state[done]]
            at, state = at[~done], state[~done]
            state = self.step[state, data[start[at] + k]]
            at, state = at[state > 0], state[state > 0]
        done = (end[at] - start[at] == self.longest) | (state == 2)
        out[at[done]] = self.edits[state[done]]
        return out


FEATURES = ("exact", "near", "words")


def hit_scores(block: Block, table: TermTable) -> dict[str, np.ndarray]:
    """Summed worth of exact and of misspelled terms in every text of a block, and its words."""
    data, w = LOWER[block.data], find_words(block)
    out = {name: np.zeros(len(block)) for name in FEATURES}
    if not len(w):
        return out
    out["words"] = np.bincount(w.text, minlength=len(block)).astype(float)
    # Punctuation around a word does not belong to it.
    begins, quoting = quotation_marks(block.data)
    letter = IS_LETTER[data] & ~quoting
    inside = np.flatnonzero(letter)
    if not len(inside):
        return out
    first = np.searchsorted(inside, w.start)
    last = np.searchsorted(inside, w.end) - 1
    some = first <= last
    start = np.where(some, inside[np.minimum(first, len(inside) - 1)], w.start)
    end = np.where(some, inside[np.maximum(last, 0)] + 1, w.start)
    # A digit or sign at an edge may stand for a letter, so the whole word counts too.
    edits = np.minimum(table.match(data, start, end), table.match(data, w.start, w.end))

    hits = np.flatnonzero(edits < 2)
    quotes = np.concatenate([[0], np.cumsum(begins)])
    low = np.maximum(hits - WINDOW, np.searchsorted(w.text, w.text[hits], "left"))
    high = np.minimum(hits + WINDOW, np.searchsorted(w.text, w.text[hits], "right") - 1)
    before = quotes[start[hits]] - quotes[w.start[low]]
    behind = quotes[w.end[high]] - quotes[end[hits]]
    worth = np.where((before % 2 == 1) & (behind % 2 == 1), QUOTED_WORTH, 1.0)
    for edit, name in enumerate(FEATURES[:2]):
        chosen = edits[hits] == edit
        out[name] = np.bincount(w.text[hits[chosen]], worth[chosen], len(block)).astype(float)
    return out


@dataclass
class ToxicityModel:
    """Terms and the weights of a logistic regression: constant, exact hits, misspelled hits, words."""

    terms: list[str]
    weights: np.ndarray


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words typical of toxic texts, from ``text`` and ``toxic`` (0 or 1), which must be bounded.

    Beside a stem stand the full words that begin with it, so that their misspellings are found too.
    """
    words = F.expr(r"filter(split(lower(text), '[^\\p{L}]+'), w -> length(w) > 2)")
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda i: F.struct(F.get("words", i).alias("word"), F.get("words", i - 1).alias("before")),
    )
    seen = (
        labelled.withColumn("words", words)
        .where("size(words) > 1")
        .select("toxic", F.explode(pairs).alias("pair"))
        .select("toxic", "pair.*")
        .distinct()
    )
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LETTERS]
    seen = seen.withColumn("word", F.explode(F.array("word", *stems))).where("word is not null")
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    shared_dir(labelled.sparkSession)
    counts = counts.checkpoint()
    share = counts.agg(F.try_divide(F.sum("toxic"), F.sum("n"))).first()[0]
    if not share or share == 1:
        return []
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * share))
    found = counts.where(F.col("toxic") >= LEAST_SHARE * F.col("n")).withColumn("evidence", evidence)
    rows = found.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), F.length("word"), "word")
    found = {r["word"]: r["evidence"] for r in rows.collect()}
    terms: list[str] = []
    for term, evidence in found.items():
        stem = term.rstrip("*")
        # A stem must say clearly more than any longer term that begins with it.
        alone = term != stem and any(
            t != term and t.startswith(stem) and e >= LEAST_STEM_GAIN * evidence for t, e in found.items()
        )
        if not alone and not any(t.endswith("*") and stem.startswith(t[:-1]) for t in terms):
            terms.append(term)
    stems = [t[:-1] for t in terms if t.endswith("*")]
    begins = F.exists(F.array(*map(F.lit, stems)), lambda stem: F.startswith("word", stem)) if stems else F.lit(False)
    full = counts.where(begins & ~F.endswith("word", F.lit("*")) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
    return terms + sorted({r["word"] for r in full.select("word").collect()} - set(terms))


def measure_hits(docs: DataFrame, terms: list[str], *columns: str) -> DataFrame:
    """``columns`` of each document, with the worth of its exact and misspelled terms."""
    table = TermTable(terms)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = hit_scores(block, table)
                own = [c.slice(block.first, len(block)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*own, *(pa.array(found[name]) for name in FEATURES)], names=[*columns, *FEATURES]
                )

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns]
    return docs.select("text", *columns).mapInArrow(measure, ", ".join([*kinds, *(f"{name} double" for name in FEATURES)]))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn terms and weights from ``text`` and ``toxic`` (0 or 1); the rows must be bounded.

    Without toxic or without clean rows there are no terms, and every text
    scores the share of toxic rows (0 without rows).
    """
    terms = learn_terms(labelled)
    hits = measure_hits(labelled, terms, "toxic").toPandas()
    y = hits["toxic"].to_numpy(float)
    # A text's hits count less the more there are, and the longer it is.
    x = np.column_stack([np.ones(len(y)), *(np.log1p(hits[name].to_numpy()) for name in FEATURES)])
    weights = np.zeros(4)
    if not terms:
        rate = min(max(y.mean() if len(y) else 0.0, 1e-9), 1 - 1e-9)
        weights[0] = np.log(rate / (1 - rate))
        return ToxicityModel(terms, weights)
    # Few labelled texts hold misspelled terms; without evidence those count somewhat less than exact ones.
    usual, hold = np.array([0.0, 4.0, 3.0, 0.0]), np.diag([1e-6, 1.0, 1.0, 1.0])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - hold @ (weights - usual)
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + hold, slope)
    return ToxicityModel(terms, weights)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a null text counts as empty."""
    hits = measure_hits(docs, model.terms, "doc_id")
    total = F.lit(float(model.weights[0]))
    for name, weight in zip(FEATURES, model.weights[1:]):
        total += float(weight) * F.log1p(name)
    return hits.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def held_out(remainder: int, of: int) -> Column:
    """Whether the checksum of the document's id leaves ``remainder`` when divided by ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out.

    At most ``TRAINING_ROWS`` labelled documents are used, chosen by a hash of
    their id.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic in (0, 1) and doc_id is not null")
    chosen = (
        labels.where(~held_out(0, 5))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(TRAINING_ROWS)
    )
    model = fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_documents(docs, model).select(
        "doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
