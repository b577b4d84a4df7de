"""Removal of passages that an earlier document already holds.

Every run of ``window`` words is compared with those of all other documents.
Neighbouring windows mostly share their least-ranked word (the minimiser), so
they travel together as one string to the bucket of that word, which sees
every copy of those windows; sorting finds them there.

* Copies inside one chunk of the input are settled before the shuffle, so a
  text copied a million times sends each passage about once per chunk.
* Words found in many documents are ranked last. Windows of nothing but such
  words are dealt out by their own hash, so no popular word fills a bucket.
* Equal hashes are confirmed byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.memory import give_back
from forumlake.llm.tables import partitions, read_table
from forumlake.llm.words import Words, gather, hash_slices, same_slices, scramble, utf8, word_bounds, word_chunks

WINDOW = 13
SAMPLE_DOCUMENTS = 5_000
FREQUENT_SHARE = 0.01
LAST = 2**63 - 1  # stands for a null id
RUN = "id bigint, first bigint, words bigint, check bigint"
COLUMNS = ["bucket", "packed", "id", "first", "words", "check"]


def repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Runs of words that also start in a document with a smaller id.

    Returns ``id, first, words, check``: the run's first word (from 0), its
    length, and the hash of its first window, which tells apart the texts of
    a repeated id. Runs may overlap. Null texts have no words; a null id
    counts as larger than any other. ``sample_documents`` bounds the rows
    from which popular words are learnt; they affect where windows travel,
    never the result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    popular = _popular_words(texts, sample_documents)
    buckets = 2 * partitions(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").fill_null(LAST).to_numpy()
            for rows, words in word_chunks(utf8(batch.column("text")), overlap=window - 1):
                yield from _cut_chunk(ids[rows], words, popular, buckets, window)
        give_back()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            settled = batch.filter(batch.column("packed").is_null())
            yield settled.select(["id", "first", "words", "check"])
            for at, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed")):
                if at != bucket and held:
                    yield _match_bucket(held, window)
                    held = []
                bucket = at
                if packed.is_valid:
                    held.append(packed.as_py())
        if held:
            yield _match_bucket(held, window)
        give_back()

    strings = texts.mapInArrow(cut, f"bucket int, packed binary, {RUN}")
    return strings.repartition(partitions(spark), "bucket").sortWithinPartitions("bucket").mapInArrow(match, RUN)


def drop_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    with_text: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each document with the words that remain.

    Returns, for every row, its id, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space), if asked
    ``kept_text`` (the text without the removed words), and the columns named
    in ``carry``. Removal is judged on the input, not on what is left. Rows
    that repeat an id are each treated by their own text.
    """
    found = (
        repeated_passages(documents, id_column, text_column, window)
        .groupBy("id")
        .agg(F.collect_list(F.struct("first", "words", "check")).alias("runs"))
    )
    texts = documents.select(
        F.col(id_column).alias("own_id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("id"),
        F.col(text_column).alias("text"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
    )
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"own_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string, carried "
    schema += texts.schema["carried"].dataType.simpleString()
    names = ["own_id", "n_words", "n_removed", "kept_sha256", "kept_text", "carried"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                runs = batch.column("runs").to_pylist()
                kept = [_remaining(text, own, window) for text, own in zip(utf8(batch.column("text")), runs)]
                words, removed, digests, left = zip(*kept)
                columns = [
                    pa.array(words, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(digests),
                    pa.array(left, pa.binary()).cast(pa.string()) if with_text else pa.nulls(len(left), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([batch.column("own_id"), *columns, batch.column("carried")], names)
        give_back()

    done = texts.join(found, "id", "left").select("own_id", "text", "runs", "carried").mapInArrow(apply, schema)
    return done.select(
        F.col("own_id").alias(id_column),
        *names[1 : 5 if with_text else 4],
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def deduplicated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once the passages of earlier documents are gone."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False)


def _popular_words(texts: DataFrame, sample: int) -> np.ndarray:
    """Sorted hashes of the words in over one in a hundred documents of a bounded sample."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in word_chunks(utf8(batch.column("text"))):
                own = hash_slices(words.data, words.starts[:-1], words.starts[1:]).view(np.int64)
                pairs = np.unique(np.stack([words.section, own]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[1])], ["word"])

    chosen = texts.select("text").sample(min(1.0, sample / max(texts.count(), 1)), seed=0)
    counted = chosen.where(F.length("text") < 20_000).mapInArrow(hashes, "word bigint").groupBy("word").count()
    rows = counted.where(F.col("count") > max(2, FREQUENT_SHARE * sample)).select("word").toPandas()
    return np.sort(rows["word"].to_numpy(dtype=np.int64).view(np.uint64))


def _cut_chunk(
    ids: np.ndarray, words: Words, popular: np.ndarray, buckets: int, window: int
) -> Iterator[pa.RecordBatch]:
    """The chunk's windows as strings for their buckets, and the copies settled within the chunk."""
    count = len(words.section) - window + 1
    begin = np.flatnonzero(words.section[: max(count, 0)] == words.section[window - 1 :])
    if not len(begin):
        return
    data, starts = words.data, words.starts
    hashes = hash_slices(data, starts[begin], starts[begin + window])
    owner, position = ids[words.section[begin]], words.position[begin]
    copies = _later_copies(data, starts[begin], starts[begin + window], hashes, owner)
    settled = _runs(owner, position, hashes, copies, np.diff(begin, prepend=-2) != 1, window)
    none = pa.nulls(len(settled[0]), pa.binary())
    home = (scramble(settled[0].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(home), none, *map(pa.array, settled)], COLUMNS)

    own = hash_slices(data, starts[:-1], starts[1:])
    rank = own >> np.uint64(1)
    if len(popular):
        known = popular[np.minimum(np.searchsorted(popular, own), len(popular) - 1)] == own
        rank |= known.astype(np.uint64) << np.uint64(63)
    at = begin[~copies]
    least = np.lib.stride_tricks.sliding_window_view(rank, window)[at].argmin(axis=1) + at
    alone = rank[least] >> np.uint64(63) == 1  # popular words only
    home = np.where(alone, hashes[~copies], scramble(own[least])) % np.uint64(buckets)
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(least, prepend=-2) != 0) | alone)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    order = np.argsort(home[first], kind="stable")
    first, last, home = first[order], last[order], home[first][order].astype(np.int32)
    begins, ends = starts[at[first]], starts[at[last] + window]
    packed, places = gather(data, begins, ends - begins)
    section = words.section[at[first]]
    columns = ids[section], words.position[at[first]], ends - begins
    cuts = np.flatnonzero(np.diff(home, prepend=-1))
    strings = [
        _pack(*(x[a:b] for x in columns), packed[places[a] : places[b]])
        for a, b in zip(cuts, np.append(cuts[1:], len(home)))
    ]
    none = pa.nulls(len(cuts), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [pa.array(home[cuts]), pa.array(strings, pa.binary()), none, none, none, none], COLUMNS
    )


def _pack(ids: np.ndarray, positions: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> bytes:
    """One compressed string of a bucket's windows; ids as steps and bytes by place, which compress better."""
    table = np.concatenate([np.diff(ids, prepend=0), positions, sizes]).astype(np.int64)
    columns = table.view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.int64(len(ids)).tobytes() + columns.tobytes() + data.tobytes(), 3)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    count = int(raw[:8].view(np.int64)[0])
    table = np.ascontiguousarray(raw[8 : 8 + 24 * count].reshape(8, -1).T).view(np.int64).ravel()
    return np.cumsum(table[:count]), table[count : 2 * count], table[2 * count :], raw[8 + 24 * count :]


def _match_bucket(held: list[bytes], window: int) -> pa.RecordBatch:
    """Runs of a bucket's windows that a smaller id holds too."""
    parts, size = [], 0
    for packed in held:
        ids, positions, sizes, data = _unpack(packed)
        starts = np.append(0, np.flatnonzero(data == 32) + 1)
        ends = np.cumsum(sizes)
        string = np.searchsorted(ends, starts[:-1], side="right")
        begin = np.flatnonzero(string[: len(string) - window + 1] == string[window - 1 :])
        string = string[begin]
        first = np.searchsorted(starts, ends - sizes)
        hashes = hash_slices(data, starts[begin], starts[begin + window])
        new = np.diff(string, prepend=-1) != 0
        parts.append((data, starts[begin] + size, starts[begin + window] + size, hashes, ids[string], positions[string] + begin - first[string], new))
        size += len(data)
    data, begins, ends, hashes, owner, position, new = map(np.concatenate, zip(*parts))
    copies = _later_copies(data, begins, ends, hashes, owner)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in _runs(owner, position, hashes, copies, new, window)], COLUMNS[2:])


def _later_copies(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, hashes: np.ndarray, owner: np.ndarray
) -> np.ndarray:
    """Which windows also lie in a document with a smaller id."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    group = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    copies = np.zeros(len(hashes), dtype=bool)
    copies[order] = owner[order] > np.minimum.reduceat(owner[order], heads)[group]
    again = order[~new]
    unlike = ~same_slices(data, begins[again], ends[again], begins[order[heads]][group[~new]], ends[order[heads]][group[~new]])
    for value in np.unique(hashes[again[unlike]]):  # different words, one hash: compare the words themselves
        members = np.flatnonzero(hashes == value)
        texts = [data[begins[i] : ends[i]].tobytes() for i in members]
        least: dict[bytes, int] = {}
        for text, i in zip(texts, members):
            least[text] = min(owner[i], least.get(text, owner[i]))
        copies[members] = [owner[i] > least[text] for text, i in zip(texts, members)]
    return copies


def _runs(
    owner: np.ndarray, position: np.ndarray, hashes: np.ndarray, copies: np.ndarray, new: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring copied windows as runs of words; ``new`` marks windows that don't follow the one before."""
    at = np.flatnonzero(copies)
    joined = np.cumsum(new)
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(joined[at], prepend=-1) != 0))
    sizes = np.diff(np.append(first, len(at))) + window - 1
    return owner[at[first]], position[at[first]], sizes, hashes[at[first]].view(np.int64)


def _remaining(text: np.ndarray, runs: list[dict] | None, window: int) -> tuple[int, int, str, bytes]:
    """Number of words, number removed, digest of the kept words, and the text without the others."""
    whole = text.tobytes()
    words = whole.split()
    if not runs:
        return len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest(), whole
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    starts = np.append(0, np.flatnonzero(data == 32) + 1)
    first, size, check = (np.array([run[k] for run in runs]) for k in ("first", "words", "check"))
    fits = first + size <= len(words)
    first, size, check = first[fits], size[fits], check[fits]
    own = hash_slices(data, starts[first], starts[first + window]).view(np.int64) == check
    keep = np.cumsum(_steps(first[own], (first + size)[own], len(words))) == 0
    digest = hashlib.sha256(b" ".join(compress(words, keep))).hexdigest()
    begins, _ = word_bounds(text)
    gone = np.flatnonzero(~keep)
    cut = np.cumsum(_steps(begins[gone], np.append(begins, len(text))[gone + 1], len(text))) > 0
    return len(words), len(gone), digest, text[~cut].tobytes()


def _steps(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One up at each begin and one down at each end; their running sum counts the ranges around a place."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, begins, 1)
    np.add.at(steps, ends, -1)
    return steps[:-1]
