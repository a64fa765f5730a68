"""Byte-level BPE ids of many texts, each distinct piece of text encoded once."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airmon.llm.words import Chunk

SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
#: Pieces that the tokenizer never splits: one space at most, then letters, digits or signs.
WHOLE_PIECE = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")
#: Distinct pieces whose ids a task remembers.
REMEMBERED = 1_000_000


def character_classes() -> np.ndarray:
    """The class of every byte; an apostrophe may begin a contraction, so it is no plain sign."""
    classes = np.full(256, OTHER, np.uint8)
    classes[0x21:0x7F] = SIGN
    classes[ord("'")] = OTHER
    for first, last, own in (("0", "9", DIGIT), ("A", "Z", LETTER), ("a", "z", LETTER)):
        classes[ord(first):ord(last) + 1] = own
    classes[[0x20, *range(0x09, 0x0E)]] = SPACE
    return classes


CLASSES = character_classes()
#: Pairs of neighbouring classes (first * 8 + second) between which the tokenizer always splits.
SPLITS = np.zeros(64, bool)
SPLITS[[a * 8 + b for a in (LETTER, DIGIT, SIGN) for b in (LETTER, DIGIT, SIGN) if a != b]] = True


def cut(chunk: Chunk) -> np.ndarray:
    """Byte positions, first and last included, at which the texts may be encoded separately.

    The tokenizer splits where letters, digits and signs meet, and around a single white-space
    character between two of them, where a blank joins what follows.  Next to other characters
    nothing is cut, so the tokenizer itself decides there.
    """
    data = chunk.data
    kinds = CLASSES[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)  # the letters from U+00C0 to U+00FF
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kinds[latin] = kinds[latin + 1] = LETTER
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = SPLITS[kinds[:-1] * 8 + kinds[1:]]
    plain = (kinds != SPACE) & (kinds != OTHER)
    single = np.flatnonzero((kinds[1:-1] == SPACE) & plain[:-2] & plain[2:]) + 1
    cuts[single] = True
    cuts[single[data[single] != 0x20] + 1] = True
    cuts[chunk.bounds] = True
    return np.flatnonzero(cuts)


def byte_characters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {byte: chr(byte) if byte in visible else chr(next(hidden)) for byte in range(256)}


class PieceEncoder:
    """Encodes texts by a tokenizer's JSON description; special tokens in a text are plain text."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.characters = {byte: c for byte, c in byte_characters().items() if byte != 0x0A}
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encoded(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece.  Only pieces that may be split further need the whole tokenizer."""
        whole = [piece for piece in pieces if WHOLE_PIECE.fullmatch(piece)]
        written = "\n".join(whole).encode().decode("latin-1").translate(self.characters).split("\n")
        tokenize, encode = self.tokenizer.model.tokenize, self.tokenizer.encode
        found = {piece: [token.id for token in tokenize(text)] for piece, text in zip(whole, written)}
        return [found[piece] if piece in found else encode(piece, add_special_tokens=False).ids for piece in pieces]

    def places_of(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each distinct piece are kept; new pieces are encoded first."""
        if len(self.places) > REMEMBERED:
            self.forget()
        new = [piece for piece in pieces if piece not in self.places]
        if new:
            found = self.encoded(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self.starts = np.concatenate([self.starts, ends])
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, one after the other, and the number of each text's ids."""
        if not len(chunk.data):
            return np.empty(0, np.uint32), np.zeros(len(chunk.bounds) - 1, np.int64)
        cuts = cut(chunk)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(chunk.data))
        pieces = pieces.dictionary_encode()
        places = self.places_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        sizes = self.starts[places + 1] - self.starts[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.searchsorted(cuts, chunk.bounds)])
