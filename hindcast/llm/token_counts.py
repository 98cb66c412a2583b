"""Keep token counts right while texts are edited.

Counting the tokens of a whole corpus again after every cleaning step is
wasteful where the step touches few words. Each document that is edited gets
a tree of sums over the counts of its words. An edit encodes only the words
that it touches, with the unchanged words next to it where they may join, and
updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hindcast.llm.pieces import PieceEncoder, cut_pieces, read_model
from hindcast.llm.words import Block, find_words, text_blocks

# An edit: number of the text in its block, first byte, byte after the last, new bytes.
Edit = tuple[int, int, int, bytes]

PRIVATE = b"[private]"
PRIVATE_DIGITS = 7


class SumTree:
    """Sums over a list of counts; replacing a range costs its length and the tree's height."""

    def __init__(self, counts: np.ndarray) -> None:
        self.levels = [np.array(counts, np.int64)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.add.reduceat(below, np.arange(0, len(below), 2)))

    @property
    def total(self) -> int:
        return int(self.levels[-1].sum())

    def replace(self, first: int, last: int, count: int) -> None:
        """Let the entries from ``first`` up to, not including, ``last`` hold ``count`` together."""
        self.levels[0][first:last] = 0
        self.levels[0][first] = count
        for below, level in zip(self.levels, self.levels[1:]):
            first, last = first // 2, (last + 1) // 2
            part = below[2 * first : 2 * last]
            level[first:last] = np.add.reduceat(part, np.arange(0, len(part), 2))


def count_tokens(block: Block, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each word of a block, and of each text."""
    pieces, words = cut_pieces(block), find_words(block)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(len(block), np.int64)
    _, lengths = encoder.encode(pieces.distinct)
    counts = lengths[pieces.code]
    word = np.searchsorted(words.start, pieces.start, "right") - 1
    return (
        np.bincount(word, counts, len(words)).astype(np.int64),
        np.bincount(pieces.text, counts, len(block)).astype(np.int64),
    )


def recount(block: Block, edits: list[Edit], encoder: PieceEncoder) -> dict[str, np.ndarray]:
    """Token counts of a block's texts before and after ``edits``.

    Edits of a text are in order and do not overlap; their places refer to the
    text as it was. Returns ``before``, ``after``, ``edits`` and
    ``bytes_encoded`` (bytes that the edits made it encode again) by text.
    """
    of_word, before = count_tokens(block, encoder)
    words = find_words(block)
    out = {"before": before, "after": before.copy()}
    out["edits"] = np.bincount([e[0] for e in edits], minlength=len(block)).astype(np.int64)
    out["bytes_encoded"] = np.zeros(len(block), np.int64)

    # Regions: runs of words that edits touch, with the new text of each.
    bounds = np.searchsorted(words.text, np.arange(len(block) + 1))
    regions: list[list] = []
    for text, start, end, new in edits:
        low, high = bounds[text], bounds[text + 1]
        offset = block.offsets[text]
        first = low + int(np.searchsorted(words.end[low:high], start + offset, "left"))
        last = low + int(np.searchsorted(words.start[low:high], end + offset, "right"))
        if first == last and low < high:  # between words: the one before, or else the one after, takes part
            first, last = (first - 1, last) if first > low else (first, last + 1)
        if regions and regions[-1][0] == text and first < regions[-1][2]:
            regions[-1][2] = max(last, regions[-1][2])
            regions[-1][3].append((start + offset, end + offset, new))
        else:
            regions.append([text, first, last, [(start + offset, end + offset, new)]])
    texts = []
    for _, first, last, changes in regions:
        at = min(changes[0][0], words.start[first]) if first < last else changes[0][0]
        stop = max(changes[-1][1], words.end[last - 1]) if first < last else changes[-1][1]
        parts = []
        for start, end, new in changes:
            parts += [block.data[at:start].tobytes(), new]
            at = end
        texts.append(b"".join([*parts, block.data[at:stop].tobytes()]))
    sizes = np.array([len(t) for t in texts], np.int64)
    again = Block(0, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
    _, counts = count_tokens(again, encoder) if texts else (None, [])

    tree, current = None, -1
    for (text, first, last, _), count, size in zip(regions, counts, sizes):
        if text != current:
            tree, current = SumTree(of_word[bounds[text] : bounds[text + 1]]), text
        out["bytes_encoded"][text] += size
        if first < last:
            tree.replace(first - bounds[text], last - bounds[text], count)
            out["after"][text] = tree.total
        else:  # the text had no words
            out["after"][text] += count
    return out


def private_words(block: Block) -> list[Edit]:
    """Edits that mask words which look personal: with an @, or with seven digits or more.

    Such are mail and network addresses, telephone and card numbers, and keys.
    """
    words = find_words(block)
    digit = np.concatenate([[0], np.cumsum((block.data >= 0x30) & (block.data <= 0x39))])
    at_sign = np.concatenate([[0], np.cumsum(block.data == 0x40)])
    private = digit[words.end] - digit[words.start] >= PRIVATE_DIGITS
    private |= at_sign[words.end] > at_sign[words.start]
    hits = np.flatnonzero(private)
    text = words.text[hits]
    offset = block.offsets[text]
    return [(int(t), int(a), int(b), PRIVATE) for t, a, b in zip(text, words.start[hits] - offset, words.end[hits] - offset)]


def count_edited(docs: DataFrame, find_edits: Callable[[Block], list[Edit]], model: str) -> DataFrame:
    """Token counts of every document before and after the edits that ``find_edits`` asks for.

    ``model`` is the content of a tokenizer file. Returns ``doc_id``,
    ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``bytes_encoded``, all
    long. A null or empty text has zeros; rows of equal id stay apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for block in text_blocks(batch.column(1), 4 << 20):
                found = recount(block, find_edits(block), encoder)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        *(pa.array(found[c]) for c in ("before", "edits", "after", "bytes_encoded")),
                    ],
                    names=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "bytes_encoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_after long, bytes_encoded long"
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def masked_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document before and after personal data are masked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_edited(docs, private_words, read_model("word_bpe_49k.json", tokenizer_dir))
