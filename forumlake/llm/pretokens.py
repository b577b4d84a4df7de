"""Pre-tokens of many texts at once: the pieces that a BPE tokenizer encodes one by one.

Characters are classed by asking the ``tokenizers`` library itself, so both
always agree on what is a letter, a number or a space. Special tokens found
in a text stay whole. Long texts are cut between words, so memory depends on
the section length and not on the longest text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
from tokenizers import Regex, normalizers

from forumlake.llm.words import hash_slices

SECTION_CHARACTERS = 500_000
QUICK_HASH_CHARACTERS = 100
SPACE, LETTER, NUMBER, OTHER, END = range(5)
_SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")
_APOSTROPHE, _BLANK = ord("'"), ord(" ")
#: Endings that follow an apostrophe in one piece.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass
class Pretokens:
    """Pre-tokens of a chunk of texts, in order."""

    codes: np.ndarray  # characters, with one spare place after each section
    begins: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # number of the text that each belongs to

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each pre-token. Regular long ones would clash in the quick hash, so they get a digest."""
        hashes = hash_slices(self.codes, self.begins, self.ends)
        for k in np.flatnonzero(self.ends - self.begins > QUICK_HASH_CHARACTERS):
            word = self.codes[self.begins[k] : self.ends[k]].tobytes()
            hashes[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return hashes

    @property
    def letters(self) -> np.ndarray:
        """Which pre-tokens are words, not numbers, signs or white space."""
        return _characters()[0][self.codes[self.ends - 1]] == LETTER

    def strings(self, which: np.ndarray) -> list[str]:
        text = self.codes.tobytes().decode("utf-32-le")
        return [text[a:b] for a, b in zip(self.begins[which].tolist(), self.ends[which].tolist())]


def pretokens(
    texts: Iterable[str | None], specials: tuple[str, ...], words_only: bool, limit: int = SECTION_CHARACTERS
) -> Iterator[Pretokens]:
    """Pre-tokens of all texts in chunks of about ``limit`` characters; null texts have none.

    ``words_only`` drops white space, lower-cases and takes numbers digit by
    digit; otherwise a piece includes the space before it.
    """
    rows, parts, whole, size = [], [], [], 0
    for row, text in enumerate(texts):
        for part, special in _sections(text or "", specials, limit):
            if words_only and not special:
                part = unicodedata.normalize("NFC", part).replace("İ", "i̇")
            if size and size + len(part) > limit:
                yield _chunk(rows, parts, whole, words_only)
                rows, parts, whole, size = [], [], [], 0
            rows.append(row)
            parts.append(part)
            whole.append(special)
            size += len(part)
    if rows:
        yield _chunk(rows, parts, whole, words_only)


def _sections(text: str, specials: tuple[str, ...], limit: int) -> Iterator[tuple[str, bool]]:
    """``(part, whether it is a special token)``, cut where pre-tokens end."""
    if any(special in text for special in specials):
        for part in re.split("(" + "|".join(map(re.escape, specials)) + ")", text):
            if part in specials:
                yield part, True
            elif part:
                yield from _sections(part, (), limit)
        return
    at = 0
    while len(text) - at > limit and (cut := _SAFE_CUT.search(text, at + limit)):
        yield text[at : cut.start()], False
        at = cut.start()
    yield text[at:], False


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower case of every character, as the tokenizers library has them."""
    every = "".join(chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        rest = normalizers.Replace(Regex(pattern), "").normalize_str(every)
        kinds[np.setdiff1d(_codes(every), _codes(rest), assume_unique=True)] = kind
    lower = np.arange(0x110000, dtype=np.uint32)
    for source, target in zip(every, normalizers.Lowercase().normalize_str("\0".join(every)).split("\0")):
        if len(target) == 1:
            lower[ord(source)] = ord(target)
    return kinds, lower


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _chunk(rows: list[int], parts: list[str], whole: list[bool], words_only: bool) -> Pretokens:
    kinds, lower = _characters()
    codes = _codes("\0".join(parts) + "\0").copy()
    if words_only:
        codes = lower[codes]
    kind = kinds[codes]
    cuts = np.cumsum([len(part) + 1 for part in parts])
    kind[cuts - 1] = END
    before = np.append(END, kind[:-1])
    begin = kind != before
    if words_only:
        begin |= kind == NUMBER
    else:
        _join_spaces(codes, kind, before, begin)
    _cut_contractions(codes, kind, begin)
    for k in np.flatnonzero(whole):
        first = cuts[k] - 1 - len(parts[k])
        codes[first : cuts[k] - 1] = _codes(parts[k])
        kind[first : cuts[k] - 1] = OTHER
        begin[first : cuts[k] - 1] = np.arange(len(parts[k])) == 0
    begins = np.flatnonzero(begin)
    ends = np.append(begins[1:], len(codes))
    kept = kind[begins] != END
    if words_only:
        kept &= kind[begins] != SPACE
    begins, ends = begins[kept], ends[kept]
    return Pretokens(codes, begins, ends, np.array(rows)[np.searchsorted(cuts, begins, side="right")])


def _join_spaces(codes: np.ndarray, kind: np.ndarray, before: np.ndarray, begin: np.ndarray) -> None:
    """The last character of white space before a piece stands alone, or joins the piece if it is a blank."""
    piece = np.flatnonzero(begin & (before == SPACE) & (kind != END))
    begin[piece - 1] = True
    begin[piece[codes[piece - 1] == _BLANK]] = False


def _cut_contractions(codes: np.ndarray, kind: np.ndarray, begin: np.ndarray) -> None:
    """An apostrophe that begins a piece takes a short ending with it; what follows is a piece of its own."""
    at = np.flatnonzero(begin & (codes == _APOSTROPHE))
    for size in (1, 2):
        endings = [_codes(x) for x in _CONTRACTIONS if len(x) == size]
        near = at[at + size < len(codes)]
        for ending in endings:
            found = near[np.all([codes[near + 1 + k] == ending[k] for k in range(size)], axis=0)]
            begin[found + 1] = False
            rest = found + 1 + size
            begin[rest[kind[rest] == LETTER]] = True
