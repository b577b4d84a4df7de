"""Nearest neighbours by cosine, found with an index of pivot permutations.

A vector is described by its nearest pivots in order of nearness: similar
vectors see the same pivots in almost the same order. Each shard of the
vectors keeps an inverted file that lists, for every pivot, the vectors near
it and the pivot's place in their order. A query looks up its own pivots,
ranks vectors by the footrule distance of the two orders, and compares the
best of them exactly. Shards and blocks of queries have a bounded size, so
the search spreads over any number of tasks.
"""

from __future__ import annotations



import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.llm.tables import read_table
from forumlake.llm.words import gather

NEIGHBOURS = 5
PIVOTS = 512
ORDER_LENGTH = 128  # nearest pivots that describe a vector
SHARD_VECTORS = 8_000
BLOCK_QUERIES = 4_000
RERANKED_SHARE = 0.08  # of a shard's distinct vectors, compared exactly
MIN_RERANKED = 200
FOUND = "query_id bigint, query bigint, vec_id bigint, score double"
FOUND_NAMES = [column.split()[0] for column in FOUND.split(", ")]


class PermutationIndex:
    """Inverted files of one shard's distinct vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, neighbours: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        self.vectors = vectors[first].astype(np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        # of equal vectors only the smallest ids can be among the neighbours; one more replaces the query's own
        pairs = np.unique(np.stack([group, ids]), axis=1)
        place = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
        self.group, self.ids = pairs[:, place <= neighbours]
        self.pivots, self.neighbours = pivots, neighbours
        self.length = min(ORDER_LENGTH, len(pivots))
        near = self.nearest_pivots(self.vectors)
        posted = np.argsort(near.ravel(), kind="stable")
        self.members, self.places = np.divmod(posted, self.length)
        self.starts = np.searchsorted(near.ravel()[posted], np.arange(len(pivots) + 1))

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.length]

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors, nearest first, ties to the smaller id."""
        sizes = self.starts[order + 1] - self.starts[order]
        members, _ = gather(self.members, self.starts[order], sizes)
        places, _ = gather(self.places, self.starts[order], sizes)
        # a pivot missing from the other order costs the full length, one in both the difference of its places
        agreement = self.length - np.abs(places - np.repeat(np.arange(self.length), sizes))
        near = np.bincount(members, agreement, len(self.vectors))
        count = max(MIN_RERANKED, int(RERANKED_SHARE * len(near)))
        best = np.sort(np.argsort(-near, kind="stable")[:count])
        query = query.astype(np.float64)
        cosines = (self.vectors[best] * query).sum(axis=1) / (self.norms[best] * np.sqrt((query**2).sum()))
        own = np.isin(self.group, best) & (self.ids != query_id)
        ids, scores = self.ids[own], cosines[np.searchsorted(best, self.group[own])]
        top = np.lexsort((ids, -scores))[: self.neighbours]
        return ids[top], scores[top]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = NEIGHBOURS,
    pivots: int = PIVOTS,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """The rows of ``vectors`` nearest to each row of ``queries``: ``query_id, rank, vec_id, score``.

    Every vector is indexed; ``pivots`` of them, chosen by a hash of their
    id, are the pivots. Vectors that are null, zero, or hold a null or a
    non-finite number take no part, nor does a query's own id. Repeated rows
    count once.
    """
    usable, asked = (_usable(frame, id_column, vector_column) for frame in (vectors, queries))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    if chosen.empty:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0)).limit(0).toDF(
            "query_id", "rank", "vec_id", "score"
        )
    points = np.stack(chosen["vector"].to_numpy()).astype(np.float64)
    points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
    shards = -(-vectors.count() // shard_vectors)
    blocks = -(-queries.count() // BLOCK_QUERIES)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, float]] = []
        if asked.num_rows and held.num_rows:
            index = PermutationIndex(held["id"].to_numpy(), _matrix(held), points, neighbours)
            queries = _matrix(asked)
            for query_id, query, order in zip(asked["id"].to_pylist(), queries, index.nearest_pivots(queries)):
                key = int(np.bitwise_xor.reduce(query.view(np.uint32) * np.arange(1, 2 * len(query), 2, dtype=np.uint32)))
                found += [(query_id, key, int(i), float(s)) for i, s in zip(*index.search(query_id, query, order))]
        columns = list(zip(*found)) or [[]] * 4
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.float64()
        return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=FOUND_NAMES)

    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))
    number = lambda count: F.pmod(F.xxhash64("id"), F.lit(max(count, 1))).cast("int")
    left = asked.distinct().select("id", "vector", number(blocks).alias("block"), spread(shards).alias("shard"))
    right = usable.select("id", "vector", number(shards).alias("shard"), spread(blocks).alias("block"))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(frame: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return frame.select(F.col(id_column).cast("bigint").alias("id"), vector.cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
