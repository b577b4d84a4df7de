"""Document quality from gradient-boosted trees over text statistics.

Statistics of every whole text feed binary trees grown on histograms: each
feature is cut into bins, and a level of a tree is one pass of counting
gradients per bin. A finished forest is a few flat arrays; all rows of a
batch walk down one level of all trees at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.tables import held_out, read_table
from forumlake.llm.words import hash_slices, scramble, utf8, word_chunks

SAMPLE_ROWS = 20_000
RUN_WORDS = 1_000
TREES = 60
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
THRESHOLD = 0.3
FEATURES = (
    "words", "letters_per_word", "capitals", "digits", "symbols", "marks", "stops", "line_length",
    "distinct_words", "repeated_neighbours", "distinct_pairs", "non_ascii", "longest_word",
)


@dataclass(frozen=True)
class Forest:
    """Complete trees level by level: node ``k`` goes on to ``2k + 1``, or ``2k + 2`` above its threshold."""

    start: float
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray
    value: np.ndarray  # tree x leaf

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), dtype=np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        while inner:
            above = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + above
            inner = inner // 2
        total = self.start + self.value[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow(
    rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = LEARNING_RATE
) -> Forest:
    """Fit a forest to labels 0 and 1 by Newton steps on the logistic loss."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if not len(rows):
        return Forest(start, feature, threshold, value)
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
    score = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best, at = _best_cuts(binned, node - first, width, slope, bend)
            found = np.isfinite(best)
            feature[tree, first : first + width], cut = np.divmod(at, BINS - 1)
            threshold[tree, first : first + width][found] = cuts[cut, feature[tree, first : first + width]][found]
            above = rows[np.arange(len(rows)), feature[tree, node]] > threshold[tree, node]
            node = 2 * node + 1 + above
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + 1)
        score += value[tree, leaf]
    return Forest(start, feature, threshold, value)


def _best_cuts(
    binned: np.ndarray, node: np.ndarray, width: int, slope: np.ndarray, bend: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gain and place (feature and bin) of the best cut of every node; minus infinity if none helps."""
    features = binned.shape[1]
    key = ((node[:, None] * features + np.arange(features)) * BINS + binned).ravel()
    sums = [
        np.bincount(key, np.repeat(x, features), width * features * BINS).reshape(width, features, BINS).cumsum(axis=2)
        for x in (slope, bend)
    ]
    (g, h), (all_g, all_h) = (x[:, :, :-1] for x in sums), (x[:, :, -1:] for x in sums)
    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
    gain[(h < 1) | (all_h - h < 1) | (gain < 1e-6)] = -np.inf
    flat = gain.reshape(width, -1)
    at = flat.argmax(axis=1)
    return flat[np.arange(width), at], at


def statistics(texts: pa.Array) -> np.ndarray:
    """Features of each whole text, in the order of ``FEATURES``; an empty or null text has zeros.

    Distinct words and pairs are counted within each run of ``RUN_WORDS``
    words, so their share does not fall as a text of one kind grows.
    """
    total = np.zeros((len(texts), 12))
    longest = np.zeros(len(texts))
    raw = utf8(texts)
    for rows, words in word_chunks(raw):
        if not len(words.section):
            continue
        row = rows[words.section]
        data, starts = words.data, words.starts
        kinds = _BYTE_KINDS[data]
        counts = [np.add.reduceat(kinds == k, starts[:-1], dtype=np.int64) for k in range(1, 7)]
        sizes = np.diff(starts) - 1
        own = hash_slices(data, starts[:-1], starts[1:])
        run = (words.position // RUN_WORDS).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        run += row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        within = row[1:] == row[:-1]
        same = (own[1:] == own[:-1]) & within
        pair = (own[1:] * np.uint64(3) + own[:-1])[within]
        columns = [np.ones(len(row)), sizes, *counts, np.append(False, same)]
        for k, column in enumerate(columns):
            total[:, k] += np.bincount(row, column, len(texts))
        later = np.append(False, within)
        for k, (values, at) in enumerate(((own, slice(None)), (pair, later)), start=len(columns)):
            _, distinct = np.unique(scramble(values + run[at]), return_index=True)
            total[:, k] += np.bincount(row[at][distinct], minlength=len(texts))
        np.maximum.at(longest, row, sizes)
    lines = np.array([np.count_nonzero(text == 10) + 1 for text in raw])
    n, letters, capitals, digits, symbols, marks, stops, non_ascii, same, distinct, pairs, _ = total.T
    words, letters = np.maximum(n, 1), np.maximum(letters, 1)
    return np.stack([
        n, letters / words, capitals / letters, digits / letters, symbols / letters, marks / words, stops / words,
        n / lines, distinct / words, same / words, pairs / words, non_ascii / letters, longest,
    ], axis=1)


#: Kinds of bytes: capitals, digits, symbols, loud marks, ends of clauses, parts of non-ASCII letters.
_BYTE_KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in enumerate((range(65, 91), range(48, 58), b"#*$%&|<>@\\^_{}~=+[]/", b"!?", b".,;:", range(128, 256)), start=1):
    _BYTE_KINDS[list(_bytes)] = _kind


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> Forest:
    """Grow a forest on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Of several labels for one id the lowest counts. Rows without an id or a
    label teach nothing.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    marks = marks.dropna().groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.FixedSizeListArray.from_arrays(pa.array(statistics(batch.column("text")).ravel()), len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), rows.cast(pa.list_(pa.float64())), batch.column("label")], ["id", "row", "label"]
            )

    chosen = texts.join(F.broadcast(marks), "id").select("id", "text", "label")
    kind = texts.schema["id"].dataType.simpleString()
    sample = chosen.mapInArrow(measure, f"id {kind}, row array<double>, label double").toPandas().sort_values("id", kind="stable")
    rows = np.stack(sample["row"].to_numpy()) if len(sample) else np.zeros((0, len(FEATURES)))
    return grow(rows, sample["label"].to_numpy())


def quality_score(text: Column, forest: Forest) -> Column:
    """Probability that a text's label is 1; empty and null texts are scored by their zeros."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.predict(statistics(texts)))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four in five of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = held_out(F.col("doc_id"))
    forest = learn_quality(documents.where(~kept), read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", kept.alias("held_out"), quality_score(F.col("text"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
