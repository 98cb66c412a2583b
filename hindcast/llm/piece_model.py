"""Encode texts into SentencePiece ids, and decode them.

An Aho-Corasick automaton over all pieces reads a text once. At each position
its output links list the pieces that end there, and each may improve the best
score of the text so far (Viterbi). The path with the largest sum of piece
scores wins. Characters that no piece covers become byte pieces, so decoding
gives back every text.

Files of the unigram kind hold log-probabilities. Files of the BPE kind hold
ranks instead; the piece of rank r is then given the probability 1 / r that
word frequencies usually follow. The ids are valid for such a model, but not
always those that merging pairs would give.

No piece contains certain pairs of neighbouring bytes, such as a letter before
a space. Texts are cut at such pairs, each distinct part is encoded once, and
many parts walk the automaton side by side.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from hindcast.llm.pieces import spread
from hindcast.llm.words import Block, text_blocks

SPACE = "▁"  # how pieces write a space
NORMAL, BYTE = 1, 6  # kinds of pieces in a model file
BPE = 2  # kind of a model
# What an uncovered character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
DECODED_ROWS = 500  # rows decoded at once


class PieceTexts:
    """The vocabulary of a SentencePiece model file: what each id stands for."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        self.proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.bytes_of = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b""
            for p in self.proto.pieces
        ]
        self.letters = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.fromiter(map(len, self.bytes_of), np.int64, len(self.bytes_of))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of texts with ``counts`` ids each, without the space before each, and where each begins (with the end)."""
        own = self.sizes[ids]
        data = self.letters[spread(self.starts[ids], own)]
        ends = np.concatenate([[0], np.cumsum(own)])[np.cumsum(counts)]
        begins = np.concatenate([[0], ends[:-1]])
        led = np.flatnonzero(ends > begins)
        led = led[data[begins[led]] == 0x20]
        sizes = ends - begins
        sizes[led] -= 1
        return np.delete(data, begins[led]), np.concatenate([[0], np.cumsum(sizes)])


class PieceModel(PieceTexts):
    """The vocabulary with the automaton that finds its pieces; the model needs byte pieces."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        proto = self.proto
        self.byte_ids = np.zeros(256, np.int32)
        self.byte_ids[[self.bytes_of[i][0] for i, p in enumerate(proto.pieces) if p.type == BYTE]] = [
            i for i, p in enumerate(proto.pieces) if p.type == BYTE
        ]
        ranks = proto.trainer_spec.model_type == BPE
        pieces = [
            (self.bytes_of[i], i, -math.log(2 - p.score) if ranks else p.score)
            for i, p in enumerate(proto.pieces)
            if p.type == NORMAL
        ]
        self.unknown = min((s for *_, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.inside = np.zeros((256, 256), bool)  # neighbouring bytes of some piece

        children: list[dict[int, int]] = [{}]
        ends = {}
        for text, number, score in pieces:
            node = 0
            for byte in text:
                following = children[node].get(byte)
                if following is None:
                    following = children[node][byte] = len(children)
                    children.append({})
                node = following
            ends[node] = (number, len(text), score)
            joined = np.frombuffer(text, np.uint8)
            self.inside[joined[:-1], joined[1:]] = True

        n = len(children)
        self.step = np.zeros((n, 256), np.int32)
        self.piece, self.length, self.score = np.full(n, -1, np.int32), np.zeros(n, np.int32), np.zeros(n)
        for node, (number, length, score) in ends.items():
            self.piece[node], self.length[node], self.score[node] = number, length, score
        self.shorter = np.zeros(n, np.int32)  # output link: the next shorter piece that ends here
        suffix = np.zeros(n, np.int32)
        queue = [0]
        for node in queue:
            back = suffix[node]
            if node:
                self.step[node] = self.step[back]
                self.shorter[node] = back if self.piece[back] >= 0 else self.shorter[back]
            for byte, child in children[node].items():
                suffix[child] = self.step[back, byte] if node else 0
                self.step[node, byte] = child
                queue.append(child)

    def segment(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of the byte runs, one run after the other, and how many each run has."""
        numbers, rows = [], []
        limit = 0
        while limit < size.max(initial=0):  # runs of similar sizes share a table
            low, limit = limit, max(16, 2 * limit)
            chosen = np.flatnonzero((size > low) & (size <= limit))
            width = max(1, (1 << 22) // limit)
            for at in range(0, len(chosen), width):
                own = chosen[at : at + width]
                found, row = self._best_paths(data, start[own], size[own])
                numbers.append(found)
                rows.append(own[row])
        if not rows:
            return np.zeros(0, np.int32), np.zeros(len(size), np.int64)
        numbers, rows = np.concatenate(numbers), np.concatenate(rows)
        return numbers[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(size))

    def _best_paths(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, longest = len(start), int(size.max())
        best = np.full((n, longest + 1), -np.inf)
        best[:, 0] = 0
        piece, length = np.zeros((n, longest + 1), np.int32), np.zeros((n, longest + 1), np.int32)
        state, char = np.zeros(n, np.int32), np.zeros(n, np.int32)
        for i in range(1, longest + 1):
            at = np.flatnonzero(size >= i)
            byte = data[start[at] + i - 1]
            state[at] = self.step[state[at], byte]
            char[at] = np.where((byte & 0xC0) == 0x80, char[at], i - 1)  # where the character began
            node = np.where(self.piece[state[at]] >= 0, state[at], self.shorter[state[at]])
            row = at[node > 0]
            node = node[node > 0]
            while len(row):
                score = best[row, i - self.length[node]] + self.score[node]
                better = score > best[row, i]
                best[row[better], i] = score[better]
                piece[row[better], i], length[row[better], i] = self.piece[node[better]], self.length[node[better]]
                node = self.shorter[node]
                row, node = row[node > 0], node[node > 0]
            # A character may end here: no byte follows that continues it.
            last = size[at] == i
            last[~last] = (data[start[at[~last]] + i] & 0xC0) != 0x80
            row = at[last]
            score = best[row, char[row]] + self.unknown
            row = row[score > best[row, i]]
            best[row, i] = best[row, char[row]] + self.unknown
            for back in range(4):
                inner = row[i - back > char[row]]
                piece[inner, i - back] = self.byte_ids[data[start[inner] + i - back - 1]]
                length[inner, i - back] = 1
        numbers, rows = [], []
        row, place = np.arange(n), size.copy()
        while len(row):
            numbers.append(piece[row, place])
            rows.append(row)
            place = place - length[row, place]
            row, place = row[place > 0], place[place > 0]
        numbers, rows = np.concatenate(numbers[::-1]), np.concatenate(rows[::-1])
        order = np.argsort(rows, kind="stable")
        return numbers[order], rows[order]

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and how many each text has. A space is put before each text."""
        sizes = np.diff(block.offsets)
        some = sizes > 0
        data = np.insert(block.data, block.offsets[:-1][some], 0x20)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(block), np.int64)
        first = np.cumsum(sizes + some) - sizes - some
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.inside[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        cut[first[some]] = True
        start = np.flatnonzero(cut)
        ends = np.append(start, len(data)).astype(np.int32)
        parts = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        code, distinct = parts.indices.to_numpy(), parts.dictionary
        _, offsets, letters = distinct.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(distinct) + 1)
        ids, counts = self.segment(np.frombuffer(letters, np.uint8), offsets[:-1].astype(np.int64), np.diff(offsets))
        begin, own = np.cumsum(counts) - counts, counts[code]
        text = np.flatnonzero(some)[np.searchsorted(first[some], start, "right") - 1]
        return ids[spread(begin[code], own)], np.bincount(text, own, len(block)).astype(np.int64)


def same_texts(block: Block, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text of a block equals the one with its number in ``data``."""
    if np.array_equal(offsets, block.offsets) and np.array_equal(data, block.data):
        return np.ones(len(block), bool)
    cut = lambda x, ends, i: x[ends[i] : ends[i + 1]]
    return np.array([np.array_equal(cut(block.data, block.offsets, i), cut(data, offsets, i)) for i in range(len(block))], bool)


def encode_texts(docs: DataFrame, model: bytes, check: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (array<int>) in place of ``text``.

    ``model`` is the content of a model file. A null or empty text has no ids.
    All other columns stay as they are; one named ``ids`` is replaced. With
    ``check`` every text is decoded again at once, and ``restored`` tells whether
    that gave it back.
    """
    columns = [c for c in docs.columns if c not in ("text", "ids", *(["restored"] if check else []))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in batches:
            for block in text_blocks(batch.column(0), 4 << 20):
                ids, counts = pieces.encode_block(block)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))
                own = [c.slice(block.first, len(block)) for c in batch.columns[1:]]
                checked = [pa.array(same_texts(block, *pieces.decode(ids, counts)))] if check else []
                yield pa.RecordBatch.from_arrays([*own, lists, *checked], names=schema.fieldNames())

    schema = docs.select(*columns).schema.add("ids", ArrayType(IntegerType()))
    if check:
        schema = schema.add("restored", "boolean")
    return docs.select("text", *columns).mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids`` added; null ids give an empty text.

    Bytes that are no characters become replacement characters.
    """
    columns = [c for c in encoded.columns if c != "text"]
    at = columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTexts(model)
        for whole in batches:
            for batch in (whole.slice(k, DECODED_ROWS) for k in range(0, len(whole), DECODED_ROWS)):
                lists = batch.column(at)
                counts = lists.value_lengths().fill_null(0).to_numpy()
                data, offsets = pieces.decode(lists.flatten().to_numpy(), counts)
                texts = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                try:
                    texts = texts.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*columns, "text"])

    return encoded.select(*columns).mapInArrow(decode, encoded.select(*columns).schema.add("text", "string"))


def read_piece_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document, and whether decoding them gives the document back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, read_piece_model(tokenizer_dir), check=True)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")
