"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import string
import unicodedata
from collections.abc import Sequence
from itertools import chain

import numpy as np

from matweave.llm.common import runs


class _Numbers(dict):
    """Numbers pieces of text in the order in which they first appear."""

    def __init__(self, known: list[bytes]):
        super().__init__(zip(known, range(len(known))))
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self[piece] = n = len(self)
        self.new.append(piece)
        return n


#: The pattern of tokenizers that take a run of letters as one piece, apart from the punctuation behind it.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PUNCTUATION = string.punctuation.encode()


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level tokenizers write for each byte: itself if it prints, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + n for n, b in enumerate(hidden)}


class Encoder:
    """Encodes texts with the tokenizers library, without special tokens.

    Where a tokenizer drops white space, a text's ids are those of its pieces
    between white space, one after another.  Words repeat, so each piece is
    encoded once and remembered; beyond ``remember`` pieces, those that no later
    batch had are forgotten.  Other tokenizers encode the whole text each time, as
    do those with special tokens that hold or take in white space.
    """

    def __init__(self, path: str, remember: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._remember = remember
        self.size = self._tokenizer.get_vocab_size()
        rules = json.loads(self._tokenizer.to_str())
        spaced = any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in rules["added_tokens"])
        probe = ["a b\nc", "a", "b", "c"]
        whole, *parts = self._encode(probe)
        self._by_piece = whole == list(chain.from_iterable(parts)) and not spaced
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self._letter_runs = [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": LETTER_RUNS}
        self._model = self._tokenizer.model
        self._bytes = _byte_letters()
        self._start([], np.empty(0, np.uint32), np.zeros(0, np.int64))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _start(self, pieces: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember these pieces alone."""
        self._numbers = _Numbers(pieces)
        self._known = len(pieces)
        self._ids = np.resize(ids, max(1 << 16, 2 * len(ids))) if len(ids) else np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(max(1 << 16, 2 * len(pieces)), np.int64)  # of piece n at n + 1
        self._ends[1 : len(pieces) + 1] = np.cumsum(counts)
        self._again = np.zeros(len(self._ends), bool)  # pieces that a later batch had too
        self._stems: dict[bytes, tuple[int, ...] | None] = {}
        self._tails: dict[bytes, tuple[int, ...]] = {b"": ()}

    def _forget(self) -> None:
        kept = np.flatnonzero(self._again[: self._known])
        kept = kept if len(kept) <= self._remember // 2 else kept[:0]
        starts, counts = self._ends[kept], self._ends[kept + 1] - self._ends[kept]
        names = list(self._numbers)
        self._start([names[n] for n in kept.tolist()], self._ids[runs(starts, counts)], counts)

    def _stem(self, stem: bytes) -> tuple[int, ...] | None:
        """The ids of a run of small letters, straight from the tokenizer's model; None for anything else."""
        text = stem.decode("utf-8", "replace")
        if not text.isalpha() or text != text.lower() or not unicodedata.is_normalized("NFC", text):
            return None
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self._bytes)
        return tuple([t.id for t in self._model.tokenize(text)])

    def _pieces(self, new: list[bytes]) -> list[Sequence[int]]:
        """The ids of each new piece."""
        if not self._letter_runs:
            return self._encode([p.decode("utf-8", "replace") for p in new])
        found: list[Sequence[int] | None] = []
        for piece in new:
            stem = piece.rstrip(_PUNCTUATION)
            tail, stem = piece[len(stem) :], stem.lower()
            if stem not in self._stems:
                self._stems[stem] = self._stem(stem)
            ids = self._stems[stem]
            if ids is not None and tail not in self._tails:
                self._tails[tail] = tuple(self._encode([tail.decode()])[0])
            found.append(None if ids is None else ids + self._tails[tail])
        others = [n for n, ids in enumerate(found) if ids is None]
        for n, ids in zip(others, self._encode([new[n].decode("utf-8", "replace") for n in others])):
            found[n] = ids
        return found

    def _learn(self) -> None:
        new, self._numbers.new = self._numbers.new, []
        found = self._pieces(new)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        start, known = int(self._ends[self._known]), self._known + len(new)
        if known + 1 > len(self._ends):
            self._ends = np.resize(self._ends, 2 * known + 1)
            self._again = np.concatenate([self._again, np.zeros(len(self._ends) - len(self._again), bool)])
        self._ends[self._known + 1 : known + 1] = start + np.cumsum(counts)
        end = int(self._ends[known])
        if end > len(self._ids):
            self._ids = np.resize(self._ids, 2 * end)
        self._ids[start:end] = np.fromiter(chain.from_iterable(found), np.uint32, end - start)
        self._known = known

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many belong to each text."""
        if not self._by_piece:
            found = self._encode([t.decode("utf-8", "replace") for t in texts])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts
        if self._known > self._remember:
            self._forget()
        pieces = [t.split() for t in texts]  # bytes split at ASCII white space only
        words = np.fromiter(map(len, pieces), np.int64, len(pieces))
        lookup = map(self._numbers.__getitem__, chain.from_iterable(pieces))
        numbers = np.fromiter(lookup, np.int64, int(words.sum()))
        self._again[numbers[numbers < self._known]] = True
        if self._numbers.new:
            self._learn()
        starts, counts = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        ids = self._ids[runs(starts, counts)]
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(words)])]
        return ids, np.diff(bounds)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and Python worker."""
    return Encoder(path)


def documents_of(texts: list[bytes], path: str, end_id: int) -> list[np.ndarray]:
    """The ids of each text, each followed by ``end_id``, as little-endian 32-bit integers."""
    ids, counts = encoder(path).encode(texts)
    ends = np.cumsum(counts)
    return np.split(np.insert(ids, ends, end_id).astype("<u4"), (ends + np.arange(1, len(ends) + 1))[:-1])
