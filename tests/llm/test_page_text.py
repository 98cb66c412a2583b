"""Articles of web pages; all pages here are made up for the tests."""

import random

import pytest

from hindcast.llm import page_text
from hindcast.llm.page_lines import page_lines
from hindcast.llm.page_text import article_texts, common_lines

SCHEMA = "page_id long, url string, html string, text string, path string, gone string"


def longest_common(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
    return row[-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(400):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = common_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(pairs) == longest_common(a, b)


@pytest.mark.parametrize(
    "html,want",
    [
        (None, []),
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        ("<p class=notice>We use cookies<p>Text<li>a<li>b<script>x<y</script>", ["Text", "a", "b"]),
        ("<body class='has-sidebar'><div>A&nbsp;\n b &amp;lt; <b>c</div><!-- <p>no -->1 < 2<br>e", ["A b &lt; c", "1 < 2 e"]),
        ("<header>Site</header><article><header><h1>T</h1></header><p>x</p><section id=comments>nice</section><article>me too</article></article>z", ["T", "x"]),
        ("<div id='mainMenu'>Home</div><main><p>Body<aside>see also</aside></main>after", ["Body"]),
        ("<table><tr><td>1<td>2</table><form>Name</form><p style='display: none'>hidden</p>", ["1", "2"]),
        ("<p title='a > b' hidden>gone</p>é<p>un<b>fini<i>shed</p> text<div", ["é", "unfinished", "text"]),
        ("<!-- never closed <p>a", []),
        ("<p>a<script>never closed <p>b", ["a"]),
    ],
)
def test_page_lines(html, want):
    assert [line.text for line in page_lines(html)] == want


def sentence(rng) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(30))


@pytest.mark.parametrize("block", [7, 512])
def test_lines_of_the_site_go_and_copies_keep_theirs(spark, monkeypatch, block):
    """No markup names the site's lines here; only comparison finds them."""
    monkeypatch.setattr(page_text, "PAGES", block)
    rng = random.Random(7)
    passage, copied = sentence(rng), [sentence(rng), sentence(rng)]
    rows, want = [], {}
    for i in range(60):
        host = f"h{i % 2}.example.org"
        article = copied if i % 6 == 0 else [sentence(rng), *([passage] if i % 10 == 3 else []), sentence(rng)]
        lines = ["Home", f"News of {host}", *article, f"All rights with {host}", "Contact"]
        rows.append((i, f"https://{host}/a/{i // 2:03}?x={i}", "".join(f"<div>{x}</div>" for x in lines), "t", "p", "g"))
        want[i] = "\n".join(article)
    rows += [rows[5], (100, None, None, None, None, None), (101, "http://[odd", "<p>only", "", "", ""), (None, None, "<p>no id", "", "", "")]
    want |= {100: "", 101: "only", None: "no id"}
    got = article_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert all(r["text"] == want[r["page_id"]] and r["n_chars"] == len(r["text"]) for r in got)


def test_no_pages(spark):
    got = article_texts(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["page_id", "url", "text", "n_chars"] and got.collect() == []
