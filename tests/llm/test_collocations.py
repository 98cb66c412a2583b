"""Phrases against plain counting; all texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from hindcast.llm import collocations

PIECE = re.compile(r"[.,;:!?\x0A-\x0D]")
WORD = re.compile(r"[^\x20\x09]+")
SCHEMA = "doc_id long, text string, lang string, phrase string, f string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list, longest: int, least: int, most: int) -> list:
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in PIECE.split((text or "").translate(LOWER)):
            words = WORD.findall(piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if any(
            l == lang and len(w) > len(words) and f >= least and 100 * f >= 80 * a and any(w[i : i + len(words)] == words for i in range(len(w)))
            for (l, w), f in counts.items()
        ):
            continue
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], total[lang]))
    found.sort()
    seen, out = Counter(), []
    for lang, score, a, phrase, left, right, n in found:
        seen[lang] += 1
        if seen[lang] <= most:
            out.append((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def sample_rows(seed: int) -> list:
    rng = random.Random(seed)
    words = ["aa", "Aa", "b", "ç", "DD", "e'e", "日本", "x y", "zz", "É"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randint(0, 60))) for _ in range(90)]
    texts += ["new york city hall " * 8, "one two", "one\u000btwo", None, "", " \t", "...", "a", "ab " * 3000] + ["left hand side. left"] * 5
    return [(i % 50, t, rng.choice(["en", "fr", "und", None, ""]), "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,least,most,block", [(1, 3, 1000, 200), (2, 5, 7, 16 << 20)])
def test_phrases_equal_plain_counting(spark, monkeypatch, seed, least, most, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    rows = sample_rows(seed)
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, least, most)
    want = expected(rows, 4, least, most)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_no_documents_give_no_phrases(spark):
    got = collocations.collocations(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and got.collect() == []


def test_pairs_of_a_block_stand_in_order(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)
    words = collocations._word_relation(spark.createDataFrame(sample_rows(3), SCHEMA)).localCheckpoint()
    frequent = collocations._frequent(words.where("places is null"), ["lang", "word"], 3)
    pairs = collocations._longer(words.where("places is not null").select("block", "places", "local"), frequent)
    found = [tuple(r) for r in pairs.where("places is null").select("block", "local", "a", "b").collect()]
    assert len({block for block, *_ in found}) > 1
    assert [r[2:] for r in sorted(found)] == [r[2:] for r in sorted(found, key=lambda r: (r[0], r[2:]))]


def test_pairs_move_in_few_bytes_and_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LIST_ROWS", 4000)
    rng = random.Random(4)
    rows = [(block, local, a, rng.randrange(3000), rng.randint(1, 3)) for block in range(4) for local, a in enumerate(sorted(rng.choices(range(900), k=5000)))]
    rows += [(block, 5000, 7, 3001, 2) for block in (3, 1, 2)]
    pairs = spark.createDataFrame(rows, "block long, local int, a long, b long, n long").repartition(2).sortWithinPartitions("block", "local")
    lists = collocations._pair_lists(pairs, 6).collect()
    assert len({r["list"] for r in lists}) == 6 and sum(r["size"] for r in lists) == len(rows)
    assert sum(len(r["packed"]) for r in lists) < 8 * len(rows)
    f, ids = Counter(), {}
    for block, local, a, b, n in rows:
        f[a, b] += n
        ids[a, b] = min(ids.get((a, b), 1 << 62), (block << collocations.LIST_BITS) + local)
    want = [((block << collocations.LIST_BITS) + local, a, b, f[a, b], ids[a, b]) for block, local, a, b, _ in rows if f[a, b] >= 4]
    assert want and sorted(map(tuple, collocations._frequent_pairs(pairs, 4).collect())) == sorted(want)
