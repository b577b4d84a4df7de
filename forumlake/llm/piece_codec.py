"""Exact ids of SentencePiece BPE models, one look-up for each marked word.

A text is read with a mark for every blank and one before its first letter.
Where no piece has a mark after another character, no merge crosses the
border before a mark, so the text falls into chunks (marks and the word after
them) that are segmented independently. Each worker keeps a table of the
distinct chunks it has met: a chunk is segmented once, and a text's ids are
those of its chunks, joined in order. The table is bounded and starts afresh
when it is full; that changes the speed, never an id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forumlake.llm.tables import read_table
from forumlake.llm.words import gather

MARK = "▁"
CHUNK = re.compile(" +[^ ]*")
BORDER = re.compile("[^ ] ")
SECTION_CHARACTERS = 500_000  # of a long text, looked up at once
TABLE_CHARACTERS = 16_000_000  # in the table of chunks; each chunk counts ENTRY_CHARACTERS more
ENTRY_CHARACTERS = 100
DECODE_IDS = 500_000  # decoded at once
ROWS = 500  # converted at once


class PieceCodec:
    """Encodes and decodes whole texts with the pieces of one model file's content."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("a piece of this model crosses the border between two words")
        # "a  b" and "Ａ" tell a model that joins blanks or replaces characters before it cuts
        if [self.library.decode(self.library.encode(text)) for text in (" a  b ", "Ａ")] != [" a  b ", "Ａ"]:
            raise ValueError("this model changes texts before it segments them")
        self.lone_mark = np.array([self.library.piece_to_id(MARK)], "<u4").tobytes()
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.table: dict[str, bytes] = {}
        self.held = 0
        self.marked = np.array([piece.startswith(MARK) for piece in pieces])
        self.control = np.array([self.library.is_control(i) for i in range(len(pieces))])
        spelled = [self._spelling(i, piece) for i, piece in enumerate(pieces)]
        self.sizes = np.array([len(x) for x in spelled])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def _spelling(self, i: int, piece: str) -> bytes:
        if self.library.is_control(i):
            return b""
        if self.library.is_unknown(i):
            return self.library.decode([i]).encode()
        return bytes([int(piece[3:-1], 16)]) if self.library.is_byte(i) else piece.replace(MARK, " ").encode()

    def encode(self, text: str | None) -> bytes:
        """Ids with those of begin and end, as little-endian unsigned 32-bit integers; null is empty."""
        return b"".join([self.begin, *map(self._section, _sections(text or "")), self.end])

    def _section(self, section: str) -> bytes:
        chunks = CHUNK.findall(section)
        if self.held > TABLE_CHARACTERS:
            self.table, self.held = {}, 0
        if new := list(set(chunks).difference(self.table)):
            self.table.update(zip(new, self._segmented(new)))
            self.held += sum(map(len, new)) + ENTRY_CHARACTERS * len(new)
        return b"".join(map(self.table.__getitem__, chunks))

    def _segmented(self, chunks: list[str]) -> Iterator[bytes]:
        """Packed ids of each chunk. All go to the library as one text, whose pieces with a mark begin the chunks."""
        words = [chunk for chunk in chunks if chunk[1:2] not in ("", " ")]
        ids = np.array(self.library.encode("".join(words)[1:]), "<u4")  # the library marks the first letter itself
        begins = np.flatnonzero(self.marked[ids]) * ids.itemsize
        packed, cuts = ids.tobytes(), [*begins.tolist(), ids.nbytes]
        own = map(packed.__getitem__, map(slice, cuts, cuts[1:]))
        if len(words) == len(chunks):
            return own
        return (next(own) if chunk[1:2] not in ("", " ") else self._blanks(chunk) for chunk in chunks)

    def _blanks(self, chunk: str) -> bytes:
        """Packed ids of a chunk that is one blank or begins with several."""
        return np.array(self.library.encode(chunk[1:]), "<u4").tobytes() if chunk != " " else self.lone_mark

    def decode(self, packed: bytes | None) -> str | None:
        """Text of packed ids, without begin, end and the first word's mark; null stays null."""
        if packed is None:
            return None
        ids = np.frombuffer(packed, "<u4")
        shown = np.flatnonzero(~self.control[ids])
        text = ids[shown[0] : shown[-1] + 1] if len(shown) else ids[:0]
        if len(text) != len(shown):  # a control id within the text cuts the bytes of a character
            return self.library.decode(ids.tolist())
        parts = []
        for at in range(0, len(text), DECODE_IDS):
            own = text[at : at + DECODE_IDS]
            parts.append(gather(self.data, self.offsets[own], self.sizes[own])[0].tobytes())
        data = b"".join(parts)
        try:
            return (data[1:] if len(text) and self.marked[text[0]] else data).decode()
        except UnicodeDecodeError:
            return self.library.decode(ids.tolist())


def _sections(text: str) -> Iterator[str]:
    """A text's marked words in sections of bounded length, each word whole."""
    if not text:
        return
    text = " " + text.replace(MARK, " ")
    at = 0
    while len(text) - at > SECTION_CHARACTERS and (border := BORDER.search(text, at + SECTION_CHARACTERS)):
        yield text[at : border.end() - 1]
        at = border.end() - 1
    yield text[at:]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def round_trip(
    documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode each row's text and decode it again: its id, ``token_ids`` and ``decoded_text``.

    Ids are those of the ``sentencepiece`` library with begin and end, packed
    as little-endian unsigned 32-bit integers. A null text counts as empty.
    Every row gives one row, whatever its id; other columns are not read.
    """
    model = documents.sparkSession.read.format("binaryFile").load(model_path).head()["content"]
    shared = documents.sparkSession.sparkContext.broadcast(bytes(model))
    kind = documents.schema[id_column].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [codec.encode(text) for text in part.column(1).to_pylist()]
                texts = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), texts], ["id", "token_ids", "decoded_text"])

    rows = documents.select(id_column, text_column).mapInArrow(convert, f"id {kind}, token_ids binary, decoded_text string")
    return rows.withColumnRenamed("id", id_column)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
