"""A BPE vocabulary file as arrays, and the merges of many words at once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from forumlake.llm.pretokens import Pretokens, pretokens
from forumlake.llm.words import gather

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
NO_MERGE = np.iinfo(np.int64).max


class PairTable:
    """Values by 64-bit key: a hash table whose few clashing keys move on to a second one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int, seed: int = 7):
        bits = max(4, int(len(keys) * 8).bit_length())
        self.shift, self.missing = np.uint64(64 - bits), missing
        self.factor = np.random.default_rng(seed).integers(2**62, 2**63, dtype=np.uint64) | np.uint64(1)
        slots = (keys * self.factor) >> self.shift
        _, own = np.unique(slots, return_index=True)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, missing, dtype=np.int64)
        self.keys[slots[own]], self.values[slots[own]] = keys[own], values[own]
        rest = np.setdiff1d(np.arange(len(keys)), own)
        self.clashes = np.zeros(1 << bits, dtype=bool)
        self.clashes[slots[rest]] = True
        self.next = PairTable(keys[rest], values[rest], missing, seed + 1) if len(rest) else None

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys * self.factor) >> self.shift
        found = self.values[slots]
        wrong = np.flatnonzero(self.keys[slots] != keys)
        found[wrong] = self.missing
        if self.next and len(wrong := wrong[self.clashes[slots[wrong]]]):
            found[wrong] = self.next.get(keys[wrong])
        return found


class Vocabulary:
    """Two kinds of files: byte-level pieces with their leading space, or lower-cased words with a word-end mark."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.specials = {token["content"]: token["id"] for token in file["added_tokens"] if token["special"]}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.words_only = bool(self.word_end)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.left = np.array([self.ids[a] for a, _ in pairs], dtype=np.uint64)
        self.right = np.array([self.ids[b] for _, b in pairs], dtype=np.uint64)
        self.merged = np.array([self.ids[a + b] for a, b in pairs], dtype=np.uint64)
        if model.get("byte_fallback") or (np.maximum(self.left, self.right) >= self.merged).any():
            raise ValueError("merges must build each token from earlier ones")
        self.ranks = PairTable((self.left << np.uint64(32)) | self.right, np.arange(len(pairs)), NO_MERGE)
        letters = byte_letters()
        self.first_ids = np.array([self.ids[c] for c in letters], dtype=np.uint64)
        self.last_ids = np.array([self.ids[c + self.word_end] for c in letters], dtype=np.uint64)

    def pretokens(self, texts: Iterable[str | None]) -> Iterator[Pretokens]:
        return pretokens(texts, tuple(self.specials), self.words_only)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens end to end, and how many each has: every round makes each word's best merge."""
        data = [word.encode() for word in words]
        sizes = np.array([len(x) for x in data], dtype=np.int64)
        flat = np.frombuffer(b"".join(data), np.uint8)
        ids, ends = self.first_ids[flat], np.cumsum(sizes)
        ids[ends - 1] = self.last_ids[flat[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = self._ranks(ids, word, np.arange(len(ids)))
        while len(ids):
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(np.append(heads, len(word)))
            best = np.repeat(np.minimum.reduceat(ranks, heads), counts)
            open_ = best != NO_MERGE
            if not open_.all():
                done.append((word[~open_], ids[~open_]))
                ids, word, ranks, best = ids[open_], word[open_], ranks[open_], best[open_]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of overlapping pairs, every second one merges
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            place = (np.cumsum(keep) - 1)[at]
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            near = np.concatenate([place, place[place > 0] - 1])
            ranks[near] = self._ranks(ids, word, near)
        words_of, flat_ids = (np.concatenate(x) for x in zip(*done)) if done else (word, ids)
        order = np.argsort(words_of, kind="stable")
        return flat_ids[order].astype(np.uint32), np.bincount(words_of, minlength=len(words))

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the merge of each symbol at ``at`` with the next one of its word."""
        following = np.minimum(at + 1, len(ids) - 1)
        ranks = self.ranks.get((ids[at] << np.uint64(32)) | ids[following])
        return np.where((word[at] == word[following]) & (following != at), ranks, NO_MERGE)


class WordCache:
    """Ids of the pre-tokens that this process has met, found again by their 64-bit hash.

    ``encode`` turns words into ids end to end and their number for each
    word. The cache starts afresh beyond ``limit`` words.
    """

    def __init__(self, vocabulary: Vocabulary, encode: Encoder | None = None, limit: int = 600_000):
        self.vocabulary, self.encode, self.limit = vocabulary, encode or vocabulary.encode, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, chunk: Pretokens, which: np.ndarray) -> np.ndarray:
        """Where the cache holds each of these pre-tokens, whose hashes must ascend without repeats."""
        hashes = chunk.hashes[which]
        if len(self.hashes) > self.limit:
            self._clear()
        place = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != hashes
        new |= place == len(self.hashes)
        if new.any():
            words = chunk.strings(which[new])
            ids, sizes = self._encoded(words)
            self.starts = np.insert(self.starts, place[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, place[new], sizes)
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.hashes, hashes)
        return place

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        specials = self.vocabulary.specials
        special = [k for k, word in enumerate(words) if word in specials]
        ids, sizes = self.encode([word for word in words if word not in specials] if special else words)
        if special:
            at = np.array(special) - np.arange(len(special))  # place among the other words
            own = np.array([specials[words[k]] for k in special], dtype=np.uint32)
            ids = np.insert(ids, np.append(0, np.cumsum(sizes))[at], own)
            sizes = np.insert(sizes, at, 1)
        return ids, sizes

    def encode_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has; a null text has none."""
        flat, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts), dtype=np.int64)
        for chunk in self.vocabulary.pretokens(texts):
            _, which, inverse = np.unique(chunk.hashes, return_index=True, return_inverse=True)
            place = self.find(chunk, which)[inverse]
            flat.append(gather(self.ids, self.starts[place], self.sizes[place])[0])
            counts += np.bincount(chunk.row, self.sizes[place], len(texts)).astype(np.int64)
        return np.concatenate(flat), counts


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def word_cache(definition: str) -> WordCache:
    """The vocabulary in a file's content with its cache, one for each process."""
    return WordCache(Vocabulary(definition))


def read_definition(spark: SparkSession, path: str) -> str:
    """The content of a vocabulary file, from any place that Spark can read."""
    return spark.read.text(path, wholetext=True).head()[0]
