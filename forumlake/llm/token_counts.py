"""Exact token counts of whole texts, without a shuffle.

Two tiers answer almost every pre-token. A compact hash table of the most
frequent ones and their lengths in tokens, learnt from a bounded sample,
goes to every executor. The rest is encoded once by each worker process,
which keeps the result. The sample decides how fast a text is counted,
never the count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.tables import read_table
from forumlake.llm.vocabulary import PairTable, read_definition, word_cache

TOKEN_LIMIT = 1024
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 20_000  # longer documents are not sampled
FREQUENT_PIECES = 20_000
UNKNOWN = -1


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    limit: int = TOKEN_LIMIT,
    sample_documents: int = SAMPLE_DOCUMENTS,
    frequent_pieces: int = FREQUENT_PIECES,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    Counts equal those of the ``tokenizers`` library for the vocabulary file
    at ``tokenizer_path`` without added begin or end tokens. A null text
    counts as empty. Columns of those names that exist are replaced.
    """
    definition = read_definition(documents.sparkSession, tokenizer_path)
    frequent = documents.sparkSession.sparkContext.broadcast(
        _frequent_pieces(documents, text_column, definition, sample_documents, frequent_pieces)
    )

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        cache, counts = word_cache(definition), np.zeros(len(texts), dtype=np.int64)
        for chunk in cache.vocabulary.pretokens(texts.to_pylist()):
            sizes = frequent.value.get(chunk.hashes)
            rare = np.flatnonzero(sizes == UNKNOWN)
            _, which, inverse = np.unique(chunk.hashes[rare], return_index=True, return_inverse=True)
            places = cache.find(chunk, rare[which])
            sizes[rare] = cache.sizes[places][inverse]
            counts += np.bincount(chunk.row, sizes, len(texts)).astype(np.int64)
        return pa.array(counts)

    return (
        documents.withColumn("n_bytes", F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long"))
        .withColumn("n_tokens", tokens(F.col(text_column)))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def _frequent_pieces(documents: DataFrame, text_column: str, definition: str, sample: int, size: int) -> PairTable:
    """Lengths in tokens of the most frequent pre-tokens of a bounded sample of texts."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(definition)
        for batch in batches:
            for chunk in cache.vocabulary.pretokens(batch.column("text").to_pylist()):
                hashes, which, counts = np.unique(chunk.hashes, return_index=True, return_counts=True)
                places = cache.find(chunk, which)
                columns = hashes.view(np.int64), cache.sizes[places], counts
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["piece", "tokens", "times"])

    texts = documents.select(F.col(text_column).alias("text")).sample(min(1.0, sample / max(documents.count(), 1)), seed=0)
    counted = texts.where(F.length("text") < SAMPLE_CHARACTERS).mapInArrow(pieces, "piece bigint, tokens bigint, times bigint")
    most = counted.groupBy("piece", "tokens").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "piece")
    rows = most.limit(size).toPandas()
    return PairTable(rows["piece"].to_numpy(np.int64).view(np.uint64), rows["tokens"].to_numpy(np.int64), UNKNOWN)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
