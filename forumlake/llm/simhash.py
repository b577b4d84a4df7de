"""Near-duplicates by SimHash, found on a grid of bit counts.

A fingerprint becomes the number of set bits in each of its 32 two-bit
segments. The Manhattan distance of two such vectors never exceeds the number
of differing bits, so fingerprints at most three bits apart are at most one
apart in one half of the vector. Each half is a grid: a fingerprint is posted
in its own cell and in the cells one step up, and fingerprints that share a
cell are compared bit by bit. Only the links of a spanning forest leave a
cell. Cells with very many fingerprints are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.memory import give_back
from forumlake.llm.tables import partitions, read_table, stored
from forumlake.llm.words import utf8, word_chunks
from forumlake.operators.graph import connected_components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
BLOCK = 20_000  # fingerprints of a cell that one task compares at once
SMALL_CELL = 16
SEGMENTS = 0x55555555  # the lower bit of each segment in half a fingerprint
LINKS = "a bigint, b bigint, cell bigint, block int, fingerprint bigint, id bigint"


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash of a text's word shingles, ASCII letters lower-cased; zero for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A
    text shorter than a shingle is one shingle.
    """

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        counts, total = np.zeros((len(texts), 64), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        digest = xxhash.xxh64_intdigest
        for rows, words in word_chunks(utf8(texts), overlap=shingle - 1):
            begins, ends = _shingles(words, shingle)
            if not len(begins):
                continue
            data = words.data.tobytes().lower()
            places = zip(words.starts[begins].tolist(), (words.starts[ends] - 1).tolist())
            hashes = np.array([digest(data[a:b], SEED) for a, b in places], dtype=np.uint64)
            row = rows[words.section[begins]]
            heads = np.flatnonzero(np.diff(row, prepend=-1))
            for part in np.array_split(np.arange(len(heads)), len(hashes) // 100_000 + 1):
                if len(part):
                    first, last = heads[part[0]], np.append(heads, len(row))[part[-1] + 1]
                    bits = np.unpackbits(hashes[first:last].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    counts[row[heads[part]]] += np.add.reduceat(bits, heads[part] - first, axis=0, dtype=np.int32)
            total += np.bincount(row, minlength=len(texts))
        bits = (2 * counts > total[:, None]).astype(np.uint8)
        give_back()
        return pa.array(np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel())

    return prints(text)


def _shingles(words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every shingle; texts shorter than one count whole."""
    count = max(len(words.section) - size + 1, 0)
    full = np.flatnonzero(words.section[:count] == words.section[size - 1 :][:count])
    heads = np.flatnonzero(np.diff(words.section, prepend=-1))
    sizes = np.diff(np.append(heads, len(words.section)))
    short = (sizes < size) & (words.position[heads] == 0)
    begins = np.append(full, heads[short])
    order = np.argsort(begins, kind="stable")
    return begins[order], np.append(full + size, (heads + sizes)[short])[order]


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    block: int = BLOCK,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every row's id, ``fingerprint`` and ``component_id``, the least id that links of near-duplicates reach.

    The columns named in ``carry`` follow unchanged.

    Two texts are linked if their fingerprints differ in at most ``max_bits``
    bits (three or fewer). Texts without words have fingerprint zero and are
    linked like any other. ``component_id`` is null if no row of the group has an id.
    """
    names = [id_column, "fingerprint", "component_id", *carry]
    return _grouped(documents, id_column, text_column, shingle, max_bits, block, carry).drop("group").toDF(*names)


def _grouped(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    block: int = BLOCK,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``group`` and then the columns of ``near_duplicates``, those carried as ``c0``, ``c1`` and so on.

    A group is named by its least fingerprint, since ids may be null or repeated.
    """
    if max_bits > 3:
        raise ValueError("the grid finds fingerprints at most three bits apart")
    prints = stored(
        documents.select(
            F.col(id_column).cast("bigint").alias("id"),
            fingerprint(F.col(text_column), shingle).alias("fingerprint"),
            F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
        ),
        "fingerprints",
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    vertices = distinct.select("fingerprint", F.col("fingerprint").alias("id"))
    components = connected_components(similar_fingerprints(vertices, max_bits, block), "a", "b")
    groups = distinct.join(components, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    firsts = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    labels = groups.drop("least").join(firsts, "group")
    return prints.join(labels, "fingerprint").select(
        "group",
        "id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        *(F.col("carried")[name].alias(f"c{k}") for k, name in enumerate(carry)),
    )


def first_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Of repeated rows one stays. Documents without an id stay only if no
    document with one is like them.
    """
    others = [name for name in documents.columns if name != id_column]
    grouped = _grouped(documents, id_column, text_column, carry=others)
    first = grouped.where("id <=> component_id").dropDuplicates(["group"])
    back = {id_column: "id", **{name: f"c{k}" for k, name in enumerate(others)}}
    return first.select(*(F.col(back[name]).alias(name) for name in documents.columns))


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints that connect all those at most ``max_bits`` apart."""
    width = partitions(prints.sparkSession)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _Cells(max_bits, block)
        for batch in batches:
            yield from cells.add(*(batch.column(k).to_numpy() for k in range(3)))
        yield from cells.finish()

    cells = prints.select(F.explode(_cells(F.col("fingerprint"))).alias("cell"), "fingerprint", "id")
    found = stored(
        cells.repartition(width, "cell").sortWithinPartitions("cell").mapInArrow(within, LINKS), "fingerprint-links"
    )
    large = found.where("cell IS NOT NULL").select("cell", "block", "fingerprint", "id")
    blocks = large.groupBy("cell").agg((F.max("block") + 1).alias("blocks"))
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    pairs = large.join(blocks, "cell").select("*", other.alias("other")).where("block != other").select(
        F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "fingerprint", "id"
    )

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _Cells(max_bits, None)
        for batch in batches:
            yield from cells.add(*(batch.column(k).to_numpy() for k in range(3)))
        yield from cells.finish()

    across = pairs.repartition(width, "cell").sortWithinPartitions("cell").mapInArrow(between, LINKS)
    return found.where("a IS NOT NULL").select("a", "b").union(across.select("a", "b"))


def _cells(fingerprint: Column) -> Column:
    """Both halves' own cell, and those with one more bit in one segment."""
    cells = []
    for half, bits in enumerate((fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32))):
        own = bits.bitwiseAND(F.lit(SEGMENTS)) + F.shiftright(bits, 1).bitwiseAND(F.lit(SEGMENTS))
        cell = own + F.lit(half << 32)
        cells.append(cell)
        cells += [F.when(own.bitwiseAND(F.lit(3 << k)) < F.lit(2 << k), cell + F.lit(1 << k)) for k in range(0, 32, 2)]
    return F.array_compact(F.array(*cells))


class _Cells:
    """Links among the fingerprints of each cell; rows come sorted by cell."""

    def __init__(self, max_bits: int, block: int | None):
        self.max_bits, self.block = max_bits, block
        self.rest = [np.zeros(0, np.int64)] * 3
        self.cell, self.blocks = None, 0  # blocks of the cell at hand that are done

    def add(self, *rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        cells, prints, ids = (np.concatenate(x) for x in zip(self.rest, rows))
        if not len(cells):
            return
        if self.blocks and cells[0] == self.cell:  # an earlier part of this cell has been dealt with
            size = int(np.searchsorted(cells, cells[0], side="right"))
            ended = size < len(cells)
            if ended or size >= self.block:
                yield from self._block(cells[:size], prints[:size], ids[:size])
                cells, prints, ids = cells[size:], prints[size:], ids[size:]
        if len(cells):
            open_ = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
            yield from self._links(cells[:open_], prints[:open_], ids[:open_])
            cells, prints, ids = cells[open_:], prints[open_:], ids[open_:]
            if self.block and len(cells) >= self.block:
                yield from self._block(cells, prints, ids)
                cells, prints, ids = cells[:0], prints[:0], ids[:0]
        self.rest = [cells, prints, ids]

    def finish(self) -> Iterator[pa.RecordBatch]:
        cells, prints, ids = self.rest
        if len(cells) and self.blocks and cells[0] == self.cell:
            yield from self._block(cells, prints, ids)
        else:
            yield from self._links(cells, prints, ids)

    def _block(self, cells: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links within blocks of one large cell, and its rows for comparison with its other blocks."""
        if cells[0] != self.cell:
            self.cell, self.blocks = cells[0], 0
        for at in range(0, len(cells), self.block):
            part = slice(at, at + self.block)
            yield from self._links(cells[part], prints[part], ids[part])
            none = pa.nulls(len(cells[part]), pa.int64())
            number = pa.array(np.full(len(cells[part]), self.blocks, dtype=np.int32))
            columns = [none, none, pa.array(cells[part]), number, pa.array(prints[part]), pa.array(ids[part])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "cell", "block", "fingerprint", "id"])
            self.blocks += 1

    def _links(self, cells: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints = prints.view(np.uint64)  # bits of a negative number would be counted without its sign
        heads = np.append(0, np.flatnonzero(np.diff(cells)) + 1)
        sizes = np.diff(np.append(heads, len(cells)))
        left, right = [], []
        for step in range(1, min(SMALL_CELL, int(sizes.max()))):
            at = np.flatnonzero(cells[:-step] == cells[step:])
            at = at[np.repeat(sizes, sizes)[at] <= SMALL_CELL]
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= self.max_bits]
            left.append(at)
            right.append(at + step)
        for k in np.flatnonzero(sizes > SMALL_CELL):
            for a, b in self._forest(prints[heads[k] : heads[k] + sizes[k]]):
                left.append(np.full(len(b), heads[k] + a))
                right.append(heads[k] + b)
        if left:
            a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
            none = [pa.nulls(len(a), kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), *none], ["a", "b", "cell", "block", "fingerprint", "id"]
            )

    def _forest(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each fingerprint with those first reached from it."""
        left, reached = np.arange(len(prints)), []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= self.max_bits
            if near.any():
                yield at, left[near]
                reached.extend(left[near])
                left = left[~near]


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group of near-duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
