"""Encode many texts with a tokenizer by encoding each distinct piece once.

The tokenizers served here split a text into pre-tokens before they merge
characters: white space separates, each digit stands alone, and runs of letters
and of other characters alternate. Texts can therefore be cut at such borders,
and equal pieces share one encoding. An apostrophe may bind to the letters
after it and is never cut off. Bytes outside ASCII are cut only after letters
that are sure to be letters (accented Latin ones).
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hindcast.llm.words import IS_SPACE, LOWER, Block, find_words

LETTER, DIGIT, OTHER, APART = 1, 2, 3, 4  # APART: bytes that are not judged

KIND = np.full(256, APART, np.uint8)
KIND[0x21:0x7F] = OTHER
KIND[ord("a") : ord("z") + 1] = LETTER
KIND[ord("A") : ord("Z") + 1] = LETTER
KIND[ord("0") : ord("9") + 1] = DIGIT
KIND[ord("'")] = APART


@dataclass
class Pieces:
    """The pieces of a block: first byte, text's number, and place among the distinct ones."""

    start: np.ndarray
    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def cut_pieces(block: Block) -> Pieces:
    """Lower-cased (A-Z) pieces of a block that can be encoded one by one."""
    data, words = LOWER[block.data], find_words(block)
    if not len(words):
        return Pieces(words.start, words.text, words.start, pa.array([], pa.string()))
    kind = KIND[data]
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    kind[:-1][accented] = LETTER
    kind[1:][accented] = LETTER
    left, right = kind[:-1], kind[1:]
    cuts = (left != right) & (left != APART) & (right != APART) | (left == DIGIT) | (right == DIGIT)
    is_start = np.zeros(len(data), bool)
    is_start[1:] = cuts
    inside = ~IS_SPACE[data]
    is_start &= inside
    is_start[words.start] = True
    start = np.flatnonzero(is_start)
    letters = np.ascontiguousarray(data[inside])
    # Without the white space, a piece ends where the next one starts.
    ends = np.append(np.cumsum(inside, dtype=np.int32)[start] - 1, len(letters)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    text = np.searchsorted(block.offsets, start, "right") - 1
    return Pieces(start, text, pieces.indices.to_numpy(), pieces.dictionary)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


# How byte-level models write each byte: printable ones as they are, others from U+0100 on.
SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
HIDDEN = [b for b in range(256) if b not in SHOWN]
BYTE_SIGNS = {b: 0x100 + k for k, b in enumerate(HIDDEN)}


class PieceEncoder:
    """Token ids of distinct pieces, from the file content of a ``tokenizers`` model.

    Words of Latin letters are single pre-tokens that no normalization
    changes, so they go straight to the merge model.
    """

    BATCH = 2_000
    MOST_KNOWN = 250_000

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.names = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}  # ids of pieces, as 32-bit integers

    def learn(self, words: list[str]) -> None:
        """Encode pieces that are not known yet."""
        merge = self.tokenizer.model.tokenize
        rest = []
        for w in words:
            if w.isalpha() and (w.isascii() or max(w) < "\u0100"):
                signs = w if w.isascii() else w.lower().encode().decode("latin-1").translate(BYTE_SIGNS)
                tokens = merge(signs)
                self.known[w] = array("I", [t.id for t in tokens]).tobytes()
            else:
                rest.append(w)
        for w, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[w] = array("I", found.ids).tobytes()

    def encode(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each piece has."""
        found: list[bytes] = []
        for at in range(0, len(distinct), self.BATCH):
            words = distinct.slice(at, self.BATCH).to_pylist()
            if len(self.known) > self.MOST_KNOWN:
                self.known.clear()
            self.learn([w for w in words if w not in self.known])
            found += [self.known[w] for w in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), lengths


def encode_block(block: Block, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block one after the other, and how many each text has."""
    pieces = cut_pieces(block)
    if not len(pieces.code):
        return np.zeros(0, np.uint32), np.zeros(len(block), np.int64)
    ids, lengths = encoder.encode(pieces.distinct)
    starts = np.cumsum(lengths) - lengths
    own = lengths[pieces.code]
    counts = np.bincount(pieces.text, own, len(block)).astype(np.int64)
    return ids[spread(starts[pieces.code], own)], counts


def texts_with(names: list[bytes], block: Block) -> np.ndarray:
    """Numbers of the texts of a block that hold any of ``names``, whatever the case of A-Z."""
    data, found = LOWER[block.data].tobytes(), []
    for name in filter(None, names):
        at = data.find(name)
        while at >= 0:
            text = int(np.searchsorted(block.offsets, at, "right")) - 1
            found.append(text)
            at = data.find(name, int(block.offsets[text + 1]))
    return np.unique(np.array(found, np.int64))


def encode_with_names(block: Block, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode_block``, but names of special tokens in a text become these tokens.

    The few texts that hold such a name are encoded whole.
    """
    ids, lengths = encode_block(block, encoder)
    named = texts_with(encoder.names, block)
    if not len(named):
        return ids, lengths
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    encoder.tokenizer.encode_special_tokens = False
    for k in named.tolist():
        text = block.data[block.offsets[k] : block.offsets[k + 1]].tobytes().decode()
        parts[k] = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    encoder.tokenizer.encode_special_tokens = True
    return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


def read_model(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
