"""Exact BPE encoding in linear time, and decoding.

A word's tokens are found from left to right without replaying merges. An
Aho-Corasick automaton gives the longest token at every position. A token is
taken if the merges would really leave it beside the one before; otherwise a
shorter one is tried, or the last one is taken back. Whether two tokens can
stand side by side is worked out once for each pair and kept in a table.
Decoding copies each id's bytes out of one array by an offset table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.tables import read_table
from forumlake.llm.vocabulary import Vocabulary, WordCache, byte_letters, read_definition
from forumlake.llm.words import gather

WORD_END_LETTERS = 0xE000  # private characters: a byte that ends a word
DECODE_IDS = 500_000  # decoded at once
ROWS = 1_000  # converted at once


class BacktrackingEncoder:
    """Encodes words as the merges of a vocabulary would."""

    def __init__(self, vocabulary: Vocabulary):
        size = max(vocabulary.ids.values()) + 1
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.letters = [chr(b) for b in range(256)]
        spelling = {int(i): chr(WORD_END_LETTERS + b) for b, i in enumerate(vocabulary.last_ids)}
        spelling |= {int(i): self.letters[b] for b, i in enumerate(vocabulary.first_ids)}
        self.marks_end = vocabulary.words_only
        self.merges: dict[tuple[int, int], int] = {}
        for rank, (a, b, c) in enumerate(zip(*(x.tolist() for x in (vocabulary.left, vocabulary.right, vocabulary.merged)))):
            self.rank[c], self.left[c], self.right[c] = rank, a, b
            self.merges[a, b] = rank
            spelling[c] = spelling[a] + spelling[b]
        ids = {text: i for i, text in spelling.items()}
        self.size = {i: len(text) for i, text in spelling.items()}
        self.shorter = {
            i: next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
            for i, text in spelling.items()
        }
        self.automaton = ahocorasick.Automaton()
        for text, i in ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        encoded = [self.encode_word(word) for word in words]
        sizes = np.array([len(ids) for ids in encoded], dtype=np.int64)
        return np.array([i for ids in encoded for i in ids], dtype=np.uint32), sizes

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        if self.marks_end:
            text = text[:-1] + chr(WORD_END_LETTERS + ord(text[-1]))
        longest: list[int | None] = [None] * len(text)
        size = self.size
        for end, token in self.automaton.iter(text):  # at each start, longer matches come later
            longest[end + 1 - size[token]] = token
        tokens: list[int] = []
        dead = set()
        at, token = 0, longest[0]
        while at < len(text):
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= size[token]
                token = self.shorter[token]
            elif at + size[token] not in dead and (not tokens or self._fits(tokens[-1], token)):
                tokens.append(token)
                at += size[token]
                token = longest[at] if at < len(text) else None
            else:
                token = self.shorter[token]
        return tokens

    def _fits(self, a: int, b: int) -> bool:
        known = self.compatible.get((a, b))
        if known is None:
            known = self.compatible[a, b] = self._stay_apart(a, b)
        return known

    def _stay_apart(self, a: int, b: int) -> bool:
        """Take back merges at the border, latest first; a merge across it must never have come before them."""
        limit = len(self.merges)
        while self.merges.get((a, b), limit) >= limit:
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                limit, b = self.rank[b] + 1, self.left[b]
            else:
                return True
        return False


class Decoder:
    """Text of ids, as the tokenizers library decodes them with special tokens kept."""

    def __init__(self, vocabulary: Vocabulary):
        self.joined = vocabulary.words_only  # such files name no decoder: token names are joined by spaces
        names = {i: name for name, i in (vocabulary.ids | vocabulary.specials).items()}
        plain = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        special = set(vocabulary.specials.values())
        spelled = [
            names.get(i, "").encode() if self.joined or i in special else b"".join(plain[c] for c in names.get(i, ""))
            for i in range(max(names) + 1)
        ]
        self.sizes = np.array([len(x) for x in spelled])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        parts = []
        for at in range(0, len(ids), DECODE_IDS):
            own = ids[at : at + DECODE_IDS]
            data, places = gather(self.data, self.offsets[own], self.sizes[own], gap=int(self.joined))
            if self.joined:
                data[places[1:] - 1] = 32
            parts.append(data.tobytes())
        text = b"".join(parts)
        return (text[:-1] if self.joined else text).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> tuple[WordCache, Decoder]:
    vocabulary = Vocabulary(definition)
    return WordCache(vocabulary, BacktrackingEncoder(vocabulary)), Decoder(vocabulary)


def encode_batch(texts: pa.Array, definition: str) -> pa.Array:
    """Ids of each text as little-endian unsigned 32-bit integers in one binary value; a null text has none."""
    flat, counts = _codec(definition)[0].encode_texts(texts.to_pylist())
    ends = np.cumsum(counts)
    data = flat.astype("<u4")
    return pa.array([data[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())


def decode_batch(packed: pa.Array, definition: str) -> pa.Array:
    """Text of ids packed by :func:`encode_batch`; special tokens are kept, and null stays null."""
    decoder = _codec(definition)[1]
    return pa.array(
        [None if x is None else decoder.decode(np.frombuffer(x, "<u4")) for x in packed.to_pylist()], pa.string()
    )


def encode(text: Column, definition: str) -> Column:
    """:func:`encode_batch` as a column."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, definition)

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """:func:`decode_batch` as a column."""

    @F.arrow_udf("string")
    def text(packed: pa.Array) -> pa.Array:
        return decode_batch(packed, definition)

    return text(ids)


def round_trip(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each row's text and decode it again: its id, ``token_ids`` and ``decoded_text``.

    Both steps run in one pass over the rows.
    """
    definition = read_definition(documents.sparkSession, tokenizer_path)
    kind = documents.schema[id_column].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = encode_batch(part.column(1), definition)
                columns = [part.column(0), ids, decode_batch(ids, definition)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "decoded_text"])

    rows = documents.select(id_column, text_column).mapInArrow(convert, f"id {kind}, token_ids binary, decoded_text string")
    return rows.withColumnRenamed("id", id_column)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
