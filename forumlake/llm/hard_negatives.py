"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is stored with a summary: for 1, 4 and 16 segments of it, the
segment's mean and its deviation from that mean. The inner product of two
segments is the product of their means, as often as they have components,
plus or minus at most the product of their deviations. These bounds discard
most rows that cannot reach a wanted range of scores, coarse segments first;
the rest is scored exactly. Vectors lie in shards of bounded size and anchors
in blocks of bounded size. Each pair of the two is one small piece of work,
and only the best rows of each pair go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.llm.tables import read_table, stored
from forumlake.llm.vectors import is_finite, of_one_length, packed, scaled, unpacked

POSITIVES = 5
NEGATIVES = 5
PERCENT = (80, 100)  # of the positive's score, between which a hard negative scores
SCALE = 256
SEGMENTS = (1, 4, 16)
SHARD_VECTORS = 16_000
BLOCK_ANCHORS = 16_000
TILE_ANCHORS = 32  # compared with a shard at once
SPARSE = 8  # survivors are scored one by one if they are fewer than one in so many
ROUNDING = 1e-5  # relative error allowed to the summaries, which are kept in single precision
FOUND = "anchor_id bigint, wanted bigint, found_id bigint, score bigint"


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each number of segments: means times the root of the segment's length, and deviations from the mean."""
    numbers, levels = vectors.astype(np.float64), []
    for count in sorted({min(count, vectors.shape[1]) for count in SEGMENTS}):
        begins = np.linspace(0, vectors.shape[1], count, endpoint=False).astype(int)
        sizes = np.diff(np.append(begins, vectors.shape[1]))
        means = np.add.reduceat(numbers, begins, axis=1) / np.sqrt(sizes)
        squares = np.add.reduceat(numbers**2, begins, axis=1)
        levels.append((means, np.sqrt(np.maximum(squares - means**2, 0))))
    return levels


@dataclass
class Shard:
    """Vectors with their ids, labels as numbers, and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    def search(
        self, anchors: Shard, lowest: np.ndarray, highest: np.ndarray, same_label: bool, best: int = 0
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(anchor, ids, scores)`` of rows that score between two limits, best first, ties to the smaller id.

        Rows of the anchor's own id take no part. With ``best``, rows that
        cannot be among that many best ones may be missing.
        """
        exact = np.float64 if self._largest() * anchors._largest() * self.vectors.shape[1] < 2**53 else np.int64
        own, others = self.vectors.astype(exact), anchors.vectors.astype(exact)
        for at in range(0, len(anchors.ids), TILE_ANCHORS):
            tile = slice(at, at + TILE_ANCHORS)
            possible = (anchors.labels[tile, None] == self.labels) == same_label
            possible &= anchors.ids[tile, None] != self.ids
            columns = np.arange(len(self.ids))
            low, high = lowest[tile, None].astype(np.float64), highest[tile, None]
            for (means, deviations), (anchor_means, anchor_deviations) in zip(self.levels, anchors.levels):
                middle = anchor_means[tile] @ means[columns].T
                slack = anchor_deviations[tile] @ deviations[columns].T
                slack += ROUNDING * (np.abs(middle) + slack) + 1
                if best and len(columns) > best:
                    least = np.where(possible, middle - slack, -np.inf)
                    low = np.maximum(low, np.partition(least, -best, axis=1)[:, [-best]])
                possible &= (middle + slack >= low) & (middle - slack <= high)
                kept = np.flatnonzero(possible.any(axis=0))
                columns, possible = columns[kept], possible[:, kept]
            row, column = np.nonzero(possible)
            if len(row) * SPARSE < possible.size:
                scores = (others[tile][row] * own[columns[column]]).sum(axis=1)
            else:
                scores = (others[tile] @ own[columns].T)[row, column]
            ids, scores = self.ids[columns[column]], scores.astype(np.int64)
            cuts = np.searchsorted(row, np.arange(possible.shape[0] + 1))
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                order = np.lexsort((ids[a:b], -scores[a:b]))
                yield at + k, ids[a:b][order], scores[a:b][order]

    def _largest(self) -> int:
        return int(np.abs(self.vectors).max(initial=1))


def mine(
    vectors: DataFrame,
    anchors: DataFrame,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id`` and both scores.

    A score is the inner product of two vectors, whose components count as
    ``floor(scale * x)``. An anchor's positives are the rows of ``vectors``
    with its label that score highest. A positive's hard negatives are the
    highest rows of another label between the two ``percent`` of its score,
    which leaves none for a negative score. Ties go to the smaller id.

    Rows with a null id, label or vector, or a vector with a null or a
    non-finite number, take no part; nor do those whose length differs from
    that of the first vector by id. Of several rows with one id, the first by
    label and vector counts. Anchors without positives give no rows.
    """

    def usable(frame: DataFrame) -> DataFrame:
        columns = {"id": F.col(id_column).cast("bigint"), "label": F.col(label_column)}
        columns["vector"] = F.col(vector_column).cast("array<double>")
        rows = frame.where(is_finite(F.col(vector_column))).select(*[x.alias(name) for name, x in columns.items()])
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull())

    rows, size = of_one_length(usable(vectors), F.col("id"))
    asked = usable(anchors).where(F.size("vector") == size)
    label_type = rows.schema["label"].dataType.simpleString()
    packed_rows = f"shard int, ids array<bigint>, labels array<{label_type}>, vectors binary, summary binary"

    def pack(group: pa.Table) -> pa.Table:
        numbers = scaled(group["vector"], size, scale)
        ids = group["id"].to_numpy()
        if len(np.unique(ids)) < len(ids):
            labels = pc.rank(group["label"], tiebreaker="dense").to_numpy()
            order = np.lexsort((*numbers.T[::-1], labels, ids))
            first = np.sort(order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))])
            group, numbers, ids = group.take(first), numbers[first], ids[first]
        summary = np.concatenate([x.ravel() for level in summaries(numbers) for x in level]).astype("<f4").tobytes()
        columns = [[group["shard"][0].as_py()], [ids], [group["label"].to_pylist()], [packed(numbers)], [summary]]
        kinds = pa.int32(), pa.list_(pa.int64()), pa.list_(group["label"].type), pa.binary(), pa.binary()
        return pa.Table.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, kinds)], ["shard", "ids", "labels", "vectors", "summary"]
        )

    def dealt(frame: DataFrame, shards: int) -> DataFrame:
        numbered = frame.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        return stored(numbered.groupBy("shard").applyInArrow(pack, packed_rows), "vector-shards")

    def read(table: pa.Table, labels: np.ndarray) -> Shard:
        ids = table["ids"].combine_chunks().flatten().to_numpy()
        numbers = unpacked(table["vectors"][0].as_py()).reshape(len(ids), size)
        flat, levels, at = np.frombuffer(table["summary"][0].as_py(), "<f4").astype(np.float64), [], 0
        for means, _ in summaries(numbers[:0]):
            part = flat[at : at + 2 * len(ids) * means.shape[1]].reshape(2, len(ids), means.shape[1])
            levels.append((part[0], part[1]))
            at += part.size
        return Shard(ids, labels, numbers, levels)

    def both(asked: pa.Table, held: pa.Table) -> tuple[Shard, Shard]:
        lists = [table["labels"].combine_chunks().flatten() for table in (asked, held)]
        labels = pa.concat_arrays(lists).dictionary_encode().indices.to_numpy()
        return read(asked, labels[: len(lists[0])]), read(held, labels[len(lists[0]) :])

    def best_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            return _found([])
        anchors, shard = both(asked, held)
        limits = np.full(len(anchors.ids), -np.inf), np.full(len(anchors.ids), np.inf)
        found = shard.search(anchors, *limits, same_label=True, best=positives)
        return _found([(anchors.ids[k], 0, ids[:positives], scores[:positives]) for k, ids, scores in found])

    def best_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            return _found([])
        anchors, shard = both(asked, held)
        wanted = dict(zip(*(asked[name].combine_chunks().flatten().to_pylist() for name in ("asked_ids", "wanted"))))
        ranges = [wanted.get(i) or [-1] for i in anchors.ids.tolist()]
        low = np.array([min(x) * percent[0] / 100 for x in ranges])
        high = np.array([max(x) * percent[1] / 100 if max(x) >= 0 else -np.inf for x in ranges])
        found = []
        for k, ids, scores in shard.search(anchors, low, high, same_label=False):
            for score in ranges[k]:
                inside = (percent[0] * score <= 100 * scores) & (100 * scores <= percent[1] * score)
                own = np.flatnonzero(inside)[:negatives]
                found.append((anchors.ids[k], score, ids[own], scores[own]))
        return _found(found)

    shards, blocks = (max(1, -(-frame.count() // most)) for frame, most in ((rows, SHARD_VECTORS), (asked, BLOCK_ANCHORS)))
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = dealt(rows, shards).withColumn("block", spread(blocks)).groupBy("shard", "block")
    asked = dealt(asked, blocks).withColumnRenamed("shard", "block").withColumn("shard", spread(shards))

    near = asked.groupBy("shard", "block").cogroup(held).applyInArrow(best_positives, FOUND)
    chosen = stored(_first(near, positives, "anchor_id").drop("rank", "wanted"), "positives")

    scores = chosen.where("score >= 0").groupBy("anchor_id").agg(F.collect_set("score").alias("scores"))
    number = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block")
    lists = F.collect_list("anchor_id").alias("asked_ids"), F.collect_list("scores").alias("wanted")
    ranged = asked.join(scores.groupBy(number).agg(*lists), "block")
    hard = ranged.groupBy("shard", "block").cogroup(held).applyInArrow(best_negatives, FOUND)
    hard = _first(hard, negatives, "anchor_id", "wanted").withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"})
    pairs = chosen.withColumnsRenamed({"found_id": "positive_id", "score": "wanted"})
    return pairs.join(hard, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("wanted").alias("positive_score"), "negative_score"
    )


def _first(found: DataFrame, count: int, *key: str) -> DataFrame:
    """The ``count`` highest rows of each key with their ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _found(parts: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    sizes = [len(ids) for _, _, ids, _ in parts]
    none = [np.zeros(0, dtype=np.int64)]
    columns = [np.repeat(np.array([part[k] for part in parts], dtype=np.int64), sizes) for k in (0, 1)]
    columns += [np.concatenate(none + [part[k] for part in parts]) for k in (2, 3)]
    return pa.Table.from_arrays([pa.array(x) for x in columns], ["anchor_id", "wanted", "found_id", "score"])


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh row moves on to the next of the ten labels."""
    vectors = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return mine(vectors, vectors.where(F.col("vec_id") % 100 == 0))
