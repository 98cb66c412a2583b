"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hindcast.llm import ctw, mixing, neardup, piece_model, pieces, quality, repeats, token_counts, token_files, topk, toxicity
from hindcast.llm.pieces import PieceEncoder, read_model
from hindcast.llm.words import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, band string, n_words string"


def texts(seed: int = 1) -> list:
    """Odd texts, copies, near copies and shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    base = [[word() for _ in range(rng.randint(40, 160))] for _ in range(12)]
    near = []
    for b in base[:4]:
        for _ in range(4):
            c = list(b)
            for _ in range(rng.randint(1, 4)):
                c[rng.randrange(len(c))] = word()
            near.append(c)
    found = [" ".join(x) for x in base + near]
    passage = " ".join(word() for _ in range(120))
    found += [f"{word()} {passage} {word()}" for _ in range(3)] + [found[0], found[0].upper()]
    return found + [None, "", " \n\t", "one", "a b c d", "x " * 300, "same line here\n" * 40, "日本語 é́ \x00 ½ 12ab's", "😀" * 150]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, f"s{i % 4}" if i % 5 else None, "b", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_text(docs) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_quality_counts(docs, empty):
    for r in quality.judge_repetition(quality.measure_repetition(docs)).collect():
        text = as_text(docs)[r["doc_id"]]
        w = WORD.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(r[c] for c in quality.COUNTS) == want
    assert quality.keep_good_documents(empty).count() == 0


def test_near_duplicate_groups(docs, empty):
    sets = {}
    for i, text in as_text(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert neardup.near_duplicate_groups(empty).count() == 0


def test_candidates_are_stored_before_sets_move(docs, monkeypatch, capsys):
    """Otherwise the disk holds the shuffles of both steps at once."""
    plans, compare = [], neardup.compare_pairs

    def watched(pairs, sketches):
        capsys.readouterr()
        pairs.explain()
        plans.append(capsys.readouterr().out)
        return compare(pairs, sketches)

    monkeypatch.setattr(neardup, "compare_pairs", watched)
    neardup.near_duplicate_groups(docs)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_short_pages_among_longer_ones_with_the_same_notice(spark):
    """Two pages, just similar enough, are found among many longer pages that hold their notice."""
    notices, longer = 20, 3_000
    notice = "transform(sequence(1, 64), k -> concat_ws('-', 'notice', notice, k))"
    own = f"transform(sequence(1, if(page in ({longer // 2}, {longer // 2 + 1}), 10, 60)), k -> concat_ws('-', id, k))"
    pages = spark.range(notices * longer).selectExpr("id", f"id div {longer} notice", f"id % {longer} page")
    found = neardup.near_duplicate_groups(pages.selectExpr("id doc_id", f"concat_ws(' ', {notice}, {own}) text"))
    linked = {(r["component_id"], r["doc_id"]) for r in found.where("doc_id != component_id").collect()}
    assert linked == {(at, at + 1) for at in range(longer // 2, notices * longer, longer)}


def test_links_that_only_a_neighbourhood_shows(spark):
    """Two documents linked with each other, not with the rest of their neighbourhood."""
    sets = [np.arange(100), np.arange(30, 130), np.arange(32, 132)]
    rows = [(i, 100, None, bytearray(s.astype(np.uint32).tobytes())) for i, s in enumerate(sets)]
    sketches = spark.createDataFrame(rows, "doc_id long, n_shingles long, registers binary, shingles binary")
    members = spark.createDataFrame([(i, 0, i) for i in range(3)], "id long, near long, component long")
    assert {frozenset(r) for r in neardup.links_inside(members, sketches).collect()} == {frozenset({1, 2})}


def test_repeated_passages(docs, empty):
    data = {i: t.encode() for i, t in as_text(docs).items()}
    seen = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    for r in repeats.cut_repeats(docs).collect():
        text = data[r["doc_id"]]
        gone = {k + j for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for j in range(400)}
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert r["n_removed"] == len(gone) and r["n_spans"] == sum(k - 1 not in gone for k in gone)
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns
    kept = Counter(t[k : k + 400] for t in (x.encode() for x in as_text(left).values()) for k in range(len(t) - 399))
    assert max(kept.values(), default=1) == 1
    assert repeats.cut_repeats(empty).count() == 0


def test_mix_reaches_targets(spark, empty):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), f"s{i % 3}" if i % 11 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sizes(mixing.count_words(docs)).toPandas()
    for _, part in mixed.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 7
    assert mixed["copies"].between(0, 3).all() and abs(mixed.groupby("source", dropna=False)["target"].first().sum() - mixed["size"].sum()) < 1
    assert mixing.mixed_documents(empty).count() == 0


def test_pieces_restore_texts(spark, docs, empty):
    model = piece_model.read_piece_model()
    encoded = piece_model.encode_texts(docs, model)
    assert set(encoded.columns) == {*docs.columns, "ids"} - {"text"}
    assert as_text(piece_model.decode_texts(encoded, model)) == as_text(docs)
    assert all(r["restored"] for r in piece_model.encode_texts(docs, model, check=True).collect())
    assert piece_model.encode_texts(empty, model).count() == 0
    broken = spark.createDataFrame([([int(piece_model.PieceModel(model).byte_ids[0xC3])],), ([],), (None,)], "ids array<int>")
    assert [r["text"] for r in piece_model.decode_texts(broken, model).collect()] == ["\ufffd", "", ""]


def test_piece_paths_are_the_best():
    """Against a plain Viterbi that tries every piece at every position."""
    model = piece_model.PieceModel(piece_model.read_piece_model())
    nodes = np.flatnonzero(model.piece >= 0)
    scores = {model.bytes_of[model.piece[k]]: model.score[k] for k in nodes}
    for text in [t for t in texts(4) if t][::4]:
        data = f" {text}".encode()[:400].decode("utf-8", "ignore").encode()
        best = [0.0] + [-math.inf] * len(data)
        for i in range(1, len(data) + 1):
            if i < len(data) and data[i] & 0xC0 == 0x80:
                continue
            begin = max(k for k in range(i) if data[k] & 0xC0 != 0x80)
            options = [best[k] + scores[data[k:i]] for k in range(max(0, i - 64), i) if data[k:i] in scores]
            best[i] = max([best[begin] + model.unknown, *options])
        (block,) = text_blocks(token_counts.pa.array([data[1:].decode()]))
        ids, _ = model.encode_block(block)
        got, at = 0.0, 0
        while at < len(ids):
            if model.bytes_of[ids[at]] in scores and ids[at] not in model.byte_ids:
                got, at = got + scores[model.bytes_of[ids[at]]], at + 1
            else:  # a character written as bytes
                lead = model.bytes_of[ids[at]][0]
                got, at = got + model.unknown, at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
        assert math.isclose(got, best[-1], rel_tol=1e-9)


def test_token_files_and_counts(spark, docs, empty, tmp_path):
    model = read_model("word_bpe_49k.json")
    encode = lambda t: Tokenizer.from_str(model).encode(t, add_special_tokens=False).ids
    token_files.write_token_files(docs, str(tmp_path / "ids"), model)
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        want = np.array([*encode(as_text(docs)[r["doc_id"]]), 1], "<u4")
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(want), want.tobytes())
        start += len(want)
    token_files.write_token_files(empty, str(tmp_path / "none"), model)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_names_of_special_tokens_are_encoded_as_the_tokenizer_does():
    model = read_model("word_bpe_49k.json")
    plain, encoder = Tokenizer.from_str(model), PieceEncoder(model)
    names = [t.content for t in plain.get_added_tokens_decoder().values()][:3]
    assert names
    rows = ["", "no name here", *names, *(f"Ab {n}{n} c,{n.upper()} {n[:-1]} é{n}" for n in names), "last one", names[0][1:]]
    (block,) = text_blocks(token_counts.pa.array(rows))
    ids, lengths = pieces.encode_with_names(block, encoder)
    want = [plain.encode(t, add_special_tokens=False).ids for t in rows]
    assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_edited_counts_equal_a_new_count():
    encoder, rng = PieceEncoder(read_model("word_bpe_49k.json")), random.Random(3)
    for _ in range(60):
        text = "".join(rng.choice("ab' .1!\n") for _ in range(rng.randint(0, 25)))
        a, b = sorted(rng.randint(0, len(text)) for _ in range(2))
        new = "".join(rng.choice("ab' ") for _ in range(3))
        (block,) = text_blocks(token_counts.pa.array([text]))
        found = token_counts.recount(block, [(0, a, b, new.encode())], encoder)
        assert found["after"][0] == len(encoder.tokenizer.encode(text[:a] + new + text[b:], add_special_tokens=False).ids)


@pytest.mark.parametrize("n,width,k", [(1, 3, 5), (6, 2, 5), (400, 4, 5), (900, 16, 20)])
def test_best_matches_are_exact(n, width, k):
    rng = np.random.default_rng(n)
    vectors, ids = rng.integers(-5, 6, (n, width)), rng.permutation(2 * n)[:n]
    found = {}
    for q, v, s in zip(*topk.search_block(ids[::3], vectors[::3], ids, vectors, k)):
        found.setdefault(q, []).append((v, s))
    for q, vector in zip(ids[::3], vectors[::3]):
        scores = vectors @ vector
        assert found.get(q, []) == [(ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]


def test_word_scores(docs):
    train = docs.doc_id % 2 == 0
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t)), None] for i, t in as_text(docs).items()}
    seen = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    for r in ctw.score_texts(docs, train).collect():
        own = tokens[r["doc_id"]]
        want = sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in own)
        assert abs(r["base_score"] - want) < 1e-6 and r["n_known"] == sum(seen[w] > 0 for w in own) and r["score"] < 0


def test_every_context_counts(spark):
    """Texts of random letters with a rare phrase, made up for the test, against the plain definition."""
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice("abcdefgh") for _ in range(20_000)) + " quick" * (i < 4)) for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, "quick quick"), (91, "Zebra")], "doc_id long, text string")
    seen = Counter()
    for _, text in rows:
        data = b"\n" * 5 + text.encode() + b"\n"
        seen.update(data[k - 5 : k + 1] for k in range(5, len(data)))
    bits, longer = Counter(), {}
    for gram, n in seen.items():
        for depth in range(6):
            for j in range(8):
                node = (gram[5 - depth : 5], (256 | gram[5]) >> (8 - j))
                bits[node, gram[5] >> (7 - j) & 1] += n
                if depth < 5:
                    longer.setdefault(node, set()).add((gram[4 - depth : 5], node[1]))
    whole, own = {}, {}
    for node in sorted({node for node, _ in bits}, key=lambda x: -len(x[0])):
        a, b = bits[node, 0], bits[node, 1]
        here = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)
        below = sum(whole[x] for x in longer[node]) if len(node[0]) < 5 else here
        top = max(here, below)
        whole[node] = top + math.log((math.exp(here - top) + math.exp(below - top)) / 2)
        own[node] = math.exp(here - whole[node]) / 2 if len(node[0]) < 5 else 1.0

    def chance(gram: bytes, j: int) -> float:
        left, mixed, one = 1.0, 0.0, 0.5
        for depth in range(6):
            node = (gram[5 - depth : 5], (256 | gram[5]) >> (8 - j))
            if node not in own:
                break
            one = (bits[node, 1] + 0.5) / (bits[node, 0] + bits[node, 1] + 1)
            left, mixed = left * (1 - own[node]), mixed + left * own[node] * one
        mixed += left * one
        return mixed if gram[5] >> (7 - j) & 1 else 1 - mixed

    found = {r["doc_id"]: r["score"] for r in ctw.score_texts(docs, docs.doc_id < 90).collect()}
    for i, text in ((90, b"quick quick"), (91, b"zebra"), (0, rows[0][1].encode())):
        data = b"\n" * 5 + text + b"\n"
        want = sum(math.log10(chance(data[k - 5 : k + 1], j)) for k in range(5, len(data)) for j in range(8))
        assert abs(found[i] - want) < 1e-5 * abs(want)


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = toxicity.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scores.where("predicted = toxic").count()
    assert right >= 0.95 * scores.count()
    table = toxicity.TermTable(["abc*", "loser"])  # harmless stand-ins for learned terms
    words = ["abcd", "xabc", "loser", "l0ser", "losers", "lose", "los"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) for w in words])
    assert table.match(data, end - [len(w) for w in words], end).tolist() == [0, 2, 0, 1, 1, 1, 2]


def test_bent_words_and_quotations():
    """Misspelled forms of a stem count as near; terms in any usual quotation marks weigh half."""
    table = toxicity.TermTable(["gremb*", "grembling"])  # made-up terms
    column = pa.array(["gremblers say", "you grenbling", "he said “grembling” then", "«grembling»", 'a "grembling', None, ""])
    (block,) = text_blocks(column)
    found = toxicity.hit_scores(block, table)
    assert found["exact"].tolist() == [1, 0, 0.5, 0.5, 1, 0, 0]
    assert found["near"].tolist() == [0, 1, 0, 0, 0, 0, 0]
