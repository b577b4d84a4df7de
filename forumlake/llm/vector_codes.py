"""Compress vectors to one short code for each of their parts, in exact integers.

Each part of the vectors has a codebook, fitted by rounds of nearest-entry
assignment and averaging. Vectors are first written once as flat blocks: for
every part, the points of a chunk are sorted along a Hilbert curve and cut
into blocks, which keep the smallest and largest value of each component and
the sum of their points. In a round, the distances from an entry to a block's
box leave a short list of entries that can be nearest to any of its points.
One entry left takes the whole block by its sum; otherwise a small integer
kernel compares the points with the short list. Nothing but the codebooks
passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.tables import read_table, stored
from forumlake.llm.vectors import is_finite, of_one_length, packed, scaled, unpacked

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
CHUNK_VECTORS = 10_000
BLOCK_POINTS = 128
HILBERT_BITS = 60  # shared by the components of a part; those beyond do not count for the order
BROADCAST_GROUPS = 100_000  # a table of sums up to this many rows goes to every executor


@dataclass
class Chunk:
    """Vectors of one chunk, part by part: points along the curve, their places in the chunk, and their blocks."""

    points: list[np.ndarray]
    places: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, bounds: np.ndarray) -> Chunk:
        parts = [vectors[:, a:b] for a, b in zip(bounds, bounds[1:])]
        places = np.array([hilbert_order(part) for part in parts])
        points = [part[place] for part, place in zip(parts, places)]
        starts = np.arange(0, len(vectors), BLOCK_POINTS)
        reduced = ([f.reduceat(part, starts) for part in points] for f in (np.minimum, np.maximum, np.add))
        return cls(points, places, *reduced)

    def row(self) -> list[bytes]:
        flat = lambda arrays: packed(np.concatenate([x.ravel() for x in arrays]))
        return [flat(self.points), packed(self.places.ravel()), flat(self.low), flat(self.high), flat(self.sums)]

    @classmethod
    def read(cls, row: list[bytes], size: int, bounds: np.ndarray) -> Chunk:
        cut = lambda data, rows: [
            x.reshape(rows, -1) for x in np.split(unpacked(data), [int(b) * rows for b in bounds[1:-1]])
        ]
        blocks = -(-size // BLOCK_POINTS)
        places = unpacked(row[1]).reshape(len(bounds) - 1, size)
        return cls(cut(row[0], size), places, *(cut(data, blocks) for data in row[2:]))

    def nearest(self, part: int, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """``(block, entries that may be nearest, each point's squared distances to them)``; one entry needs none."""
        gap = np.maximum(self.low[part][:, None] - entries, entries - self.high[part][:, None])
        least = (np.maximum(gap, 0) ** 2).sum(axis=2)
        reach = np.maximum(np.abs(self.low[part][:, None] - entries), np.abs(self.high[part][:, None] - entries))
        possible = least <= (reach**2).sum(axis=2).min(axis=1, keepdims=True)
        for block, mask in enumerate(possible):
            short = np.flatnonzero(mask)
            if len(short) == 1:
                yield block, short, None
                continue
            points = self.points[part][block * BLOCK_POINTS : (block + 1) * BLOCK_POINTS]
            yield block, short, ((points[:, None] - entries[short]) ** 2).sum(axis=2)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Places of the points in the order in which a Hilbert curve through their box meets them."""
    axes = list(points.T[:HILBERT_BITS])
    if not axes or not len(points):
        return np.arange(len(points))
    bits = min(16, HILBERT_BITS // len(axes))
    axes = [(axis - axis.min()) * ((1 << bits) - 1) // max(np.ptp(axis), 1) for axis in axes]
    for bit in range(bits - 1, 0, -1):  # turn and mirror the axes of each cell as the curve does
        below = (1 << bit) - 1
        for k in range(len(axes)):
            upper = (axes[k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[k]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            axes[k] = axes[k] ^ swap if k else axes[0]
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros(len(points), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(len(points), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flip) >> bit & 1)
    return np.argsort(place, kind="stable")


@dataclass
class Compressed:
    """``rows`` with their carried columns, ``code`` and ``error``, and each part's codebook."""

    rows: DataFrame
    codebooks: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all entries' components, in order of part, entry and place."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel()).encode()).hexdigest()


def compress(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    carry: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> Compressed:
    """Fit codebooks on all vectors and give each its ``code`` and squared ``error``.

    Components count as ``floor(scale * x)``. A part's codebook begins with
    that part of the ``entries`` vectors of smallest id (all, if fewer; null
    ids come last, equal ids in order of their vectors). Ties go to the lower
    entry, and an entry that nothing is nearest to stays as it is. A code has
    two hexadecimal digits for each part.

    Vectors that are null or hold a null or a non-finite number are left out,
    as are those whose length differs from that of the first vector by id. A
    length that ``parts`` does not divide gives parts that differ by one.
    Repeated rows and ids are kept and counted. Without vectors the result
    and the codebooks are empty.
    """
    names = [id_column, *carry]
    held = F.struct(*[F.col(name).alias(f"c{k}") for k, name in enumerate(names)]).alias("held")
    vector = F.col(vector_column).cast("array<double>").alias("vector")
    order = F.col("held.c0").asc_nulls_last()
    usable, size = of_one_length(vectors.where(is_finite(F.col(vector_column))).select(held, vector), order)
    bounds = np.linspace(0, size, parts + 1).astype(int)
    seeds = usable.orderBy(order, "vector").limit(entries).select("vector").toArrow()
    start = scaled(seeds["vector"], size, scale)
    codebooks = [start[:, a:b] for a, b in zip(bounds, bounds[1:])]
    held_type = usable.schema["held"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_VECTORS):
                part = batch.slice(at, CHUNK_VECTORS)
                chunk = Chunk.of(scaled(part.column("vector"), size, scale), bounds)
                rows = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("held"))
                data = pa.array([chunk.row()], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([rows, data], ["held", "data"])

    chunks = stored(usable.mapInArrow(blocks, f"held array<{held_type}>, data array<binary>"), "vector-blocks")
    for _ in range(rounds if size else 0):
        codebooks = _averaged(chunks, codebooks, bounds)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, data in enumerate(batch.column("data")):
                held = batch.column("held")[k].values
                codes, errors = _codes(Chunk.read(data.as_py(), len(held), bounds), codebooks)
                digits = codes.astype(np.uint8).tobytes().hex()
                texts = pa.array([digits[a : a + 2 * parts] for a in range(0, len(digits), 2 * parts)], pa.string())
                yield pa.RecordBatch.from_arrays([held, texts, pa.array(errors)], ["held", "code", "error"])

    rows = chunks.mapInArrow(coded, f"held {held_type}, code string, error bigint")
    shown = [F.col(f"held.c{k}").alias(name) for k, name in enumerate(names)]
    return Compressed(rows.select(*shown, "code", "error"), codebooks)


def _codes(chunk: Chunk, codebooks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's entry for every part, and its squared distance from them."""
    size = chunk.places.shape[1]
    codes, errors = np.zeros((size, len(codebooks)), dtype=np.int64), np.zeros(size, dtype=np.int64)
    for part, entries in enumerate(codebooks):
        for block, short, distances in chunk.nearest(part, entries):
            own = slice(block * BLOCK_POINTS, (block + 1) * BLOCK_POINTS)
            place = chunk.places[part, own]
            if distances is None:
                distances = ((chunk.points[part][own] - entries[short]) ** 2).sum(axis=1, keepdims=True)
            codes[place, part] = short[distances.argmin(axis=1)]
            errors[place] += distances.min(axis=1)
    return codes, errors


def _averaged(chunks: DataFrame, codebooks: list[np.ndarray], bounds: np.ndarray) -> list[np.ndarray]:
    """Codebooks whose entries are the floored means of the points nearest to them."""
    begins = np.cumsum([0, *(book.shape[0] * (book.shape[1] + 1) for book in codebooks)])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((book.shape[0], book.shape[1] + 1), dtype=np.int64) for book in codebooks]
        for batch in batches:
            for held, data in zip(batch.column("held"), batch.column("data")):
                chunk = Chunk.read(data.as_py(), len(held.values), bounds)
                for part, entries in enumerate(codebooks):
                    _add_sums(totals[part], chunk, part, entries)
        flat = np.concatenate([x.ravel() for x in totals])
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], ["cell", "total"])

    cells = chunks.mapInArrow(sums, "cell bigint, total bigint").groupBy("cell")
    flat = np.zeros(begins[-1], dtype=object)
    for cell, total in cells.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():  # as many as the codebooks hold
        flat[cell] = int(total)
    means = []
    for book, a, b in zip(codebooks, begins, begins[1:]):
        totals = flat[a:b].reshape(book.shape[0], -1)
        used = totals[:, -1] > 0
        book = book.copy()
        book[used] = (totals[used, :-1] // totals[used, -1:]).astype(np.int64)
        means.append(book)
    return means


def _add_sums(totals: np.ndarray, chunk: Chunk, part: int, entries: np.ndarray) -> None:
    """Add each point's components, and one, to its nearest entry; a block with one such entry adds its sum."""
    for block, short, distances in chunk.nearest(part, entries):
        points = chunk.points[part][block * BLOCK_POINTS : (block + 1) * BLOCK_POINTS]
        if distances is None:
            totals[short[0], :-1] += chunk.sums[part][block]
            totals[short[0], -1] += len(points)
        else:
            nearest = short[distances.argmin(axis=1)]
            np.add.at(totals, nearest, np.column_stack([points, np.ones(len(points), dtype=np.int64)]))


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows equal in ``group``, where nulls are equal."""
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
    if sums.count() <= BROADCAST_GROUPS:
        sums = F.broadcast(sums)
    return rows.join(sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, their errors, and the summed error of each label."""
    found = compress(read_table(spark, tables_dir, "embeddings"), carry=("label",))
    rows = with_group_total(stored(found.rows, "vector-codes"), "label", "error", "label_error")
    return rows.select("vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))
