"""Packing of documents into training sequences beside their lexical neighbours.

Whole windows of long documents become sequences of their own. What is left
of each document, its rest, is dealt out by topic, so that rests with like
words from the whole corpus meet in one shard of bounded size. Each shard has
an inverted index with BM25 weights, whose document frequencies are those of
the whole corpus. A seed asks the index for unused neighbours, which fill its
window one after the other; the one that overflows is cut and seeds the next
window with its rest. Only the last sequence of a shard is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.memory import give_back
from forumlake.llm.tables import partitions, read_table, stored
from forumlake.llm.vocabulary import read_definition, word_cache
from forumlake.llm.words import gather

WINDOW = 2048
END_ID = 1
SHARD_DOCUMENTS = 8192  # at most; shards are planned half as large, since topics differ in size
ENCODED_DOCUMENTS = 1024  # encoded at once
COMMON = 8  # a term in more than one of so many documents has its weights in a full row
NEAREST = 64  # neighbours put in order at first
DROP_SHARE = 8  # used documents leave the index when they make up one in so many
K1, B = 1.2, 0.75
TOPICS = 64
TOPIC_BITS, TOPIC_DEPTH = 6, 10  # a document's nearest topics, nearest first, in one number
TOPIC_SAMPLE = 4096  # documents that topics are learned from
TOPIC_CHARACTERS = 10_000  # the end of a text, where its rest lies
TOPIC_ROUNDS = 6
PIECES = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class Collection:
    """What BM25 needs to know of all documents together."""

    rarity: np.ndarray  # inverse document frequency by token id
    mean_size: float

    @classmethod
    def counted(cls, documents: int, tokens: int, spread: np.ndarray) -> Collection:
        """From the number of documents, of their tokens, and of documents with each token id."""
        return cls(np.log1p((documents - spread + 0.5) / (spread + 0.5)), max(tokens / max(documents, 1), 1))

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> Collection:
        return cls.counted(len(documents), sum(map(len, documents)), np.bincount(_terms(documents)[1]))

    def weights(self, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Weight of each term that occurs so many times in a document of that size."""
        return self.rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes / self.mean_size))


def _terms(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(document, term, times, size of the document)`` for every term of every document, in order."""
    sizes = np.array([len(ids) for ids in documents], dtype=np.int64)
    pairs = np.repeat(np.arange(len(documents)) << 32, sizes) | np.concatenate(documents).astype(np.int64)
    pairs, times = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, times, sizes[pairs >> 32]


class LexicalIndex:
    """BM25 weights of a shard's rests by term; terms are token ids.

    Rests that were used are dropped from time to time, so that a search
    weighs little more than those that can still be chosen.
    """

    def __init__(self, rests: list[np.ndarray], collection: Collection):
        documents, terms, times, sizes = _terms(rests)
        order = np.argsort(terms, kind="stable")
        self.documents, self.count = documents[order], len(rests)
        self.numbers = np.arange(len(rests))  # of the documents still held
        self.weights = collection.weights(terms, times, sizes)[order]
        self.terms, self.starts, self.spread = np.unique(terms[order], return_index=True, return_counts=True)
        common = np.flatnonzero(self.spread * COMMON > self.count)
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.count))
        for row, k in enumerate(common):
            own = slice(self.starts[k], self.starts[k] + self.spread[k])
            self.rows[row, self.documents[own]] = self.weights[own]

    def _keep(self, held: np.ndarray) -> None:
        """Drop all but the ``held`` documents; their weights stay as they are."""
        posted = held[self.documents]
        before = np.append(0, np.cumsum(posted))
        ends = before[self.starts + self.spread]
        self.starts = before[self.starts]
        self.spread = ends - self.starts
        self.documents, self.weights = (np.cumsum(held) - 1)[self.documents[posted]], self.weights[posted]
        self.rows, self.numbers = np.ascontiguousarray(self.rows[:, held]), self.numbers[held]
        self.count = len(self.numbers)

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """BM25 score of every document still held for all terms of ``ids``."""
        own = np.searchsorted(self.terms, np.unique(ids))
        rows = self.row[own]
        rare = own[rows < 0]
        documents, _ = gather(self.documents, self.starts[rare], self.spread[rare])
        weights, _ = gather(self.weights, self.starts[rare], self.spread[rare])
        total = np.bincount(documents, weights, self.count).astype(np.float64)  # whole numbers if there are none
        for row in rows[rows >= 0]:  # one after the other, as most common terms are not asked for
            total += self.rows[row]
        return total

    def neighbours(self, ids: np.ndarray, unused: np.ndarray, most: int | None = None) -> np.ndarray:
        """Unused documents, best first; the best ``most`` of them, and their equals, if given.

        A document once used must stay so.
        """
        held = unused[self.numbers]
        if held.sum() * DROP_SHARE < self.count * (DROP_SHARE - 1):
            self._keep(held)
            held = np.ones(self.count, dtype=bool)
        found, order = self.numbers[held], -self.scores(ids)[held]
        if most is not None and most < len(order):
            near = order <= np.partition(order, most)[most]
            found, order = found[near], order[near]
        return found[np.argsort(order, kind="stable")]


def pack_shard(
    rests: list[np.ndarray], window: int = WINDOW, collection: Collection | None = None
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of documents shorter than a window, as lists of ``(document, start, length)``.

    Without a ``collection`` these documents are the whole corpus.
    """
    index, unused = LexicalIndex(rests, collection or Collection.of(rests)), np.ones(len(rests), dtype=bool)
    seed, taken = 0, 0  # the seed, and how much of it earlier windows hold
    while seed is not None:
        unused[seed] = False
        sequence, room = [], window
        queue = iter([seed])
        seed_ids, seed = rests[seed], None
        searches = iter((NEAREST, None))  # all others only where the nearest don't fill the window
        while room:
            at = next(queue, None)
            if at is None:
                if not unused.any():
                    break
                queue = iter(index.neighbours(seed_ids, unused, next(searches)))
                continue
            size = min(room, len(rests[at]) - taken)
            sequence.append((int(at), taken, size))
            unused[at] = False
            room -= size
            taken = taken + size if taken + size < len(rests[at]) else 0
            if taken:
                seed = at
        yield sequence
        if seed is None and unused.any():
            seed = int(unused.argmax())


class Topics:
    """Groups of documents with like words, learned from some documents by spherical k-means."""

    def __init__(self, sample: list[np.ndarray]):
        self.collection = Collection.of(sample)
        size = len(self.collection.rarity)
        self.collection = Collection(np.append(self.collection.rarity, 0), self.collection.mean_size)
        documents, terms, weights = self._vectors(sample)
        own = np.arange(len(sample)) % TOPICS
        firsts = documents < TOPICS  # each topic starts as one document
        for _ in range(TOPIC_ROUNDS):
            cells = (terms * TOPICS + own[documents])[firsts]
            sums = np.bincount(cells, weights[firsts], (size + 1) * TOPICS).reshape(-1, TOPICS)
            self.centres = (sums / np.maximum(np.sqrt((sums**2).sum(axis=0)), 1e-9)).astype(np.float32)
            own, firsts = self._closeness(documents, terms, weights).argmax(axis=1), slice(None)
        like, tour = self.centres.T @ self.centres, [0]
        while len(tour) < TOPICS:  # like topics get close numbers
            like[:, tour[-1]] = -1
            tour.append(int(like[tour[-1]].argmax()))
        self.centres = np.ascontiguousarray(self.centres[:, tour])

    def _vectors(self, rests: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(document, term, weight)`` at unit length; terms that were not in the sample weigh nothing."""
        documents, terms, times, sizes = _terms(rests)
        terms = np.minimum(terms, len(self.collection.rarity) - 1)
        weights = self.collection.weights(terms, times, sizes)
        length = np.sqrt(np.bincount(documents, weights**2))
        return documents, terms, (weights / np.maximum(length, 1e-9)[documents]).astype(np.float32)

    def _closeness(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        heads = np.append(np.flatnonzero(np.diff(documents, prepend=-1)), len(documents))
        parts = []
        for k in range(0, len(heads) - 1, 128):
            ends = heads[k : k + 129]
            part = slice(ends[0], ends[-1])
            parts.append(np.add.reduceat(self.centres[terms[part]] * weights[part, None], ends[:-1] - ends[0]))
        return np.concatenate(parts)

    def places(self, rests: list[np.ndarray]) -> np.ndarray:
        """A number for each document; the closer two numbers, the more of their nearest topics agree."""
        nearest = np.argsort(-self._closeness(*self._vectors(rests)), axis=1, kind="stable")[:, :TOPIC_DEPTH]
        return (nearest << (TOPIC_BITS * np.arange(TOPIC_DEPTH)[::-1])).sum(axis=1)


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = True,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    A document is its text's ids followed by ``end_id``; a null text has only
    that id. Returns one row for each piece: the document's id, ``start``
    (its ids before the piece), ``length``, ``ids_crc32`` (of the piece's ids
    as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in that sequence and, if asked, ``token_ids``. Every id lies
    in exactly one piece; repeated rows are packed each on their own.
    """
    definition = read_definition(documents.sparkSession, tokenizer_path)
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {PIECES}, token_ids binary"
    names = [id_column, *(x.split()[0] for x in schema.split(", ")[1:])]
    documents = documents.select(id_column, text_column)

    def encode(texts: pa.Array) -> list[np.ndarray]:
        flat, counts = word_cache(definition).encode_texts(texts.to_pylist())
        ends = np.cumsum(counts)
        return [np.append(flat[a:b], end_id).astype("<u4") for a, b in zip(ends - counts, ends)]

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rests = [ids[-(len(ids) % window or window) :].tobytes() for ids in encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rests, pa.binary())], ["ids"])

    count = documents.count()
    some = F.pmod(F.xxhash64(id_column, text_column), F.lit(count // TOPIC_SAMPLE + 1)) == 0
    sample = documents.where(some).select(F.substring(text_column, -TOPIC_CHARACTERS, TOPIC_CHARACTERS))
    sample = sorted(bytes(row.ids) for row in sample.mapInArrow(sampled, "ids binary").collect())
    order = np.random.default_rng(0).permutation(len(sample))
    topics = Topics([np.frombuffer(sample[k], "<u4") for k in order]) if sample else None

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole windows as they stay, and rests with their place among the topics."""
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_DOCUMENTS):
                part = batch.slice(at, ENCODED_DOCUMENTS)
                tokens, out, rests = encode(part.column(1)), [], []
                for k, ids in enumerate(tokens):
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        whole, data = len(piece) == window, piece.tobytes()
                        if not whole:
                            rests.append((len(out), piece))
                        kept = data if with_ids or not whole else None
                        out.append((k, start, len(piece), zlib.crc32(data), len(ids), 2 * number, 0, kept))
                        number += 1
                places = np.zeros(len(out), dtype=np.int64)
                if rests and topics:
                    places[[k for k, _ in rests]] = topics.places([piece for _, piece in rests])
                yield _batch(part.column(0), out, [*names, "place"], pa.array(places))
        give_back()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for shard in _shards(batches, shard_documents):
            own, starts, totals, data = (shard.column(k).combine_chunks() for k in range(4))
            rests, out = [np.frombuffer(ids, "<u4") for ids in data.to_pylist()], []
            starts, totals = starts.to_pylist(), totals.to_pylist()
            for sequence in pack_shard(rests, window, collection):
                offset = 0
                for k, start, size in sequence:
                    ids = rests[k][start : start + size].tobytes()
                    kept = ids if with_ids else None
                    out.append((k, starts[k] + start, size, zlib.crc32(ids), totals[k], 2 * number + 1, offset, kept))
                    offset += size
                number += 1
            yield _batch(own, out, names)
        give_back()

    found = stored(documents.mapInArrow(pieces, f"{schema}, place bigint"), "packing-pieces")
    rests = found.where(F.col("length") < window)
    collection = _collection(rests)
    parts = min(2 * count // shard_documents + 1, partitions(documents.sparkSession))
    near = rests.repartitionByRange(parts, "place", "sequence_id")
    near = near.sortWithinPartitions("place", "sequence_id").select(id_column, "start", "doc_tokens", "token_ids")
    every = found.where(F.col("length") == window).drop("place").union(near.mapInArrow(packed, schema))
    return every if with_ids else every.drop("token_ids")


def _batch(own: pa.Array, rows: list[tuple], names: list[str], *more: pa.Array) -> pa.RecordBatch:
    """Rows that begin with the place of their document's id in ``own`` and end with token ids."""
    at, *columns, ids = zip(*rows)
    columns = [pa.array(column, pa.int64()) for column in columns]
    return pa.RecordBatch.from_arrays([own.take(pa.array(at)), *columns, pa.array(ids, pa.binary()), *more], names)


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Consecutive rows, ``limit`` at a time."""
    held, count = [], 0
    for batch in batches:
        while count + batch.num_rows >= limit:
            yield pa.Table.from_batches([*held, batch.slice(0, limit - count)])
            batch = batch.slice(limit - count)
            held, count = [], 0
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _collection(rests: DataFrame) -> Collection:
    """Document frequencies and mean size over all rests."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                own = np.bincount(_terms([np.frombuffer(x, "<u4") for x in batch.column(0).to_pylist()])[1])
                size = max(len(own), len(total))
                total = np.pad(own, (0, size - len(own))) + np.pad(total, (0, size - len(total)))
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "documents"])

    documents, tokens = rests.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).head()
    counts = rests.select("token_ids").mapInArrow(spread, "term bigint, documents bigint")
    found = counts.groupBy("term").agg(F.sum("documents").alias("documents")).toPandas().to_numpy(dtype=np.int64)
    every = np.zeros(found[:, 0].max(initial=-1) + 1, dtype=np.int64)
    every[found[:, 0]] = found[:, 1]
    return Collection.counted(documents, tokens, every)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), path, with_ids=False)
