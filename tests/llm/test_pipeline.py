"""The stages of the corpus pipeline on odd rows; all texts here are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, clean string, doc struct<row:long>"


def words(rng, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Clean texts, one passage of 60 words in several, repeated rows, missing ids, replacement characters."""
    rng = random.Random(11)
    passage = words(rng, 60)
    texts = [words(rng, 120) for _ in range(20)]
    texts[3] = f"{words(rng, 70)} {passage} {words(rng, 70)}"
    texts[4] = f"é{words(rng, 70)}ü{passage}日本 {words(rng, 70)}"
    texts[5] = f"�{texts[5]} ��"
    out = [(i, t, "en", f"s{i % 3}", len(t), "clash", (i,)) for i, t in enumerate(texts)]
    out += [out[7], (None, words(rng, 120), None, None, None, None, None), (None, words(rng, 120), "en", "s1", 0, "", (1,))]
    return out + [(90, None, "en", "s0", 0, "", None), (91, "", None, "s0", 0, "", None), (92, "too short", "en", "s0", 9, "", None)], passage


def texts_of(df) -> Counter:
    return Counter(r["text"] for r in df.collect())


def test_stages_keep_clean_documents(spark, rows):
    given, passage = rows
    docs = spark.createDataFrame(given, SCHEMA)
    stage = dict(pipeline.STAGES)
    good = Counter(r[1] for r in given if r[1] and len(r[1]) > 20)

    kept = stage["quality rules"](spark, docs, "")
    assert kept.schema == docs.schema and texts_of(kept) == good
    once = stage["near duplicates"](spark, docs, "")
    assert once.columns == docs.columns and set(good) <= set(texts_of(once)) and max(texts_of(once).values()) == 1

    cut = stage["repeated passages"](spark, docs, "")
    left = texts_of(cut)
    assert cut.columns == docs.columns
    assert all(r["n_chars"] == len(r["text"]) for r in cut.collect())
    assert sum(passage in t for t in left) == 1
    changed = set(left) - set(good) - {"too short"}
    assert len(changed) == 1 and not any("�" in t for t in changed)
    assert all(left[t] == n for t, n in good.items() if passage not in t)

    mixed = texts_of(stage["source weights"](spark, kept, ""))
    assert set(mixed) <= set(good) and max(mixed.values()) <= 3


def test_the_first_document_keeps_a_passage(spark, rows):
    given, passage = rows
    left = {r["doc_id"]: r["text"] for r in pipeline.repeated_passages(spark, spark.createDataFrame(given[:20], SCHEMA), "").collect()}
    want = {r[0]: r[1] for r in given[:20]}
    want[4] = want[4].replace(passage, "")
    assert left == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").collect() == [], name
