"""Language of every word, and so of a text, by a linear-chain conditional random field.

A word's affixes, character n-grams and its entry in a lexicon speak for
each language; learned transitions say how seldom a text switches. The
forward-backward algorithm turns both into the probability of each language
at each word, so a text may mix languages. A document's language is the one
with the largest share of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.llm.memory import give_back
from forumlake.llm.pretokens import Pretokens, pretokens
from forumlake.llm.tables import held_out, read_table
from forumlake.llm.words import gather, scramble

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 600  # learnt from, about as many of each language
LEAST_DOCUMENTS = 20  # of each language, however many there are
SAMPLE_CHARACTERS = 8_000  # learnt from a longer document: one passage, anywhere in it
BUCKETS = 1 << 16
LEXICON_COUNT = 3  # occurrences in the sample that put a word into the lexicon
ROUNDS = 25
SPAN_WORDS = 15
SPANS = 8
SECTION_CHARACTERS = 250_000  # of texts, labelled at once
BLOCK_NUMBERS = 1 << 19  # in the transition matrices held at once


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature bucket x language
    lexicon: np.ndarray  # sorted hashes of known words
    entries: np.ndarray  # known word x language
    transitions: np.ndarray  # language before x language

    def emissions(self, chunk: Pretokens) -> np.ndarray:
        """How much each word speaks for each language."""
        _, which, inverse = np.unique(chunk.hashes, return_index=True, return_inverse=True)
        features, sizes = word_features(chunk, which)
        scores = np.add.reduceat(self.weights[features], np.cumsum(sizes) - sizes, axis=0)
        known, place = find(self.lexicon, chunk.hashes[which])
        scores[known] += self.entries[place]
        return scores[inverse]

    def word_probabilities(self, chunk: Pretokens) -> np.ndarray:
        first = np.diff(chunk.row, prepend=-1) != 0
        return marginals(self.emissions(chunk), self.transitions, first)[0]


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in an ordered array, and where."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    known = np.flatnonzero(ordered[place] == values)
    return known, place[known]


def letter_words(texts: list[str | None]) -> Iterator[Pretokens]:
    """Lower-cased runs of letters of all texts, in chunks."""
    for chunk in pretokens(texts, (), words_only=True, limit=SECTION_CHARACTERS):
        keep = chunk.letters
        if keep.any():
            yield Pretokens(chunk.codes, chunk.begins[keep], chunk.ends[keep], chunk.row[keep])


def word_features(chunk: Pretokens, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of words, end to end, and how many each has.

    Features are pairs and triples of letters, with a mark at either end of
    the word, and the first and last two and four letters.
    """
    sizes = chunk.ends[which] - chunk.begins[which]
    letters, starts = gather(chunk.codes, chunk.begins[which], sizes, gap=1)
    ends = starts[1:] - 1
    letters = letters.astype(np.uint64) + np.uint64(2)
    letters[ends] = 1
    at = lambda step: letters[np.clip(np.arange(len(letters)) + step, 0, len(letters) - 1)]
    before = np.append(np.uint64(1), letters[:-1])  # the mark after one word stands before the next
    pairs = before * np.uint64(0x1000003) + letters
    triples = pairs * np.uint64(0x1000003) + at(1)
    triples[ends] = pairs[ends] * np.uint64(0x1000003)
    affixes = []
    for size in (2, 4):
        reach = np.minimum(sizes, size)
        for kind, begin in enumerate((starts[:-1], ends - reach)):
            value = np.full(len(which), 2 * size + kind, dtype=np.uint64)
            for k in range(size):
                value = value * np.uint64(0x1000003) + np.where(k < reach, letters[np.minimum(begin + k, ends)], 0).astype(np.uint64)
            affixes.append(value)
    counts = 2 * (sizes + 1) + len(affixes)
    features = np.zeros(counts.sum(), dtype=np.uint64)
    heads = np.cumsum(counts) - counts
    inner = np.arange(len(letters)) - np.repeat(starts[:-1], sizes + 1) + np.repeat(heads, sizes + 1)
    features[inner] = pairs
    features[inner + np.repeat(sizes + 1, sizes + 1)] = triples + np.uint64(7)
    for k, value in enumerate(affixes):
        features[heads + 2 * (sizes + 1) + k] = value
    return (scramble(features) % np.uint64(BUCKETS)).astype(np.int64), counts


def marginals(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over one long chain that starts afresh at every ``first`` word.

    Returns each word's probability of each label, and the expected number of
    transitions between labels. The chain goes by in blocks that hand their
    last vector on, so memory does not grow with the square of the labels.
    """
    count, labels = emissions.shape
    size = max(2, BLOCK_NUMBERS // labels**2)
    blocks = [slice(a, min(a + size, count)) for a in range(0, count, size)]
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    switch = np.exp(transitions)

    def steps(block: slice) -> np.ndarray:
        return np.where(first[block, None, None], 1.0, switch) * local[block, None, :]

    forward, backward, pairs = np.empty_like(local), np.empty_like(local), np.zeros((labels, labels))
    vector = np.ones(labels)
    for block in blocks:
        forward[block] = _chain(steps(block), vector)
        vector = forward[block.stop - 1]
    vector = np.ones(labels)
    for block in reversed(blocks):
        matrices = steps(block)
        own = backward[block]
        own[-1] = vector
        own[:-1] = _chain(matrices[:0:-1].transpose(0, 2, 1), vector)[::-1]
        vector = matrices[0] @ own[0]
        vector = vector / vector.sum()
        inner = np.flatnonzero(~first[block])
        inner = inner[inner + block.start > 0]
        joint = forward[inner + block.start - 1][:, :, None] * matrices[inner] * own[inner][:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True), pairs


def _chain(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Row vectors ``v[t] = v[t-1] @ steps[t]`` up to scale, from ``start``.

    The chain is cut into segments whose products are built side by side.
    """
    count, labels, _ = steps.shape
    if not count:
        return np.ones((0, labels))
    width = int(np.ceil(np.sqrt(count)))
    padded = np.concatenate([steps, np.ones((-count % width, labels, labels))]).reshape(-1, width, labels, labels)
    products = np.empty_like(padded)
    product = np.eye(labels)
    for k in range(width):
        product = product @ padded[:, k]
        product = product / product.sum(axis=(1, 2), keepdims=True)
        products[:, k] = product
    entry = np.tile(start, (len(padded), 1))
    for k in range(1, len(padded)):
        vector = entry[k - 1] @ products[k - 1, -1]
        entry[k] = vector / vector.sum()
    chain = np.einsum("si,skij->skj", entry, products).reshape(-1, labels)[:count]
    return chain / chain.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], rounds: int = ROUNDS) -> LanguageModel:
    """Learn from texts that are each in one language, by ascending the likelihood (Adam).

    Their words are dealt anew into short spans, several to a sequence, so
    the transitions learn from texts that switch.
    """
    languages = sorted(set(labels)) or [UNKNOWN]
    gold = np.array([languages.index(label) for label in labels], dtype=np.int64)
    chunks = list(letter_words(texts))
    hashes = np.concatenate([np.zeros(0, np.uint64), *(chunk.hashes for chunk in chunks)])
    truth = np.concatenate([np.zeros(0, np.int64), *(gold[chunk.row] for chunk in chunks)])
    known, which, word, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    features, sizes = _features_of(chunks, which)
    lexicon = np.flatnonzero(times >= LEXICON_COUNT)
    order = np.concatenate([np.zeros(0, np.int64), *_spans(truth)])
    word, truth = word[order], truth[order]
    first = np.arange(len(word)) % (SPAN_WORDS * SPANS) == 0

    count = len(languages)
    entry_of = np.full(len(known), len(lexicon))
    entry_of[lexicon] = np.arange(len(lexicon))
    parameters = [np.zeros((BUCKETS, count)), np.zeros((len(lexicon) + 1, count)), np.zeros((count, count))]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in parameters]
    heads, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(known)), sizes)
    inner = np.flatnonzero(~first)
    seen = np.zeros((count, count))
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
    for step in range(1, rounds + 1 if len(word) else 1):
        weights, entries, transitions = parameters
        scores = np.add.reduceat(weights[features], heads, axis=0) + entries[entry_of]
        chances, pairs = marginals(scores[word], transitions, first)
        error = np.eye(count)[truth] - chances
        by_word = np.stack([np.bincount(word, error[:, k], len(known)) for k in range(count)], axis=1)
        slopes = [
            np.stack([np.bincount(features, by_word[owner, k], BUCKETS) for k in range(count)], axis=1),
            np.stack([np.bincount(entry_of, by_word[:, k], len(lexicon) + 1) for k in range(count)], axis=1),
            seen - pairs,
        ]
        slopes[1][-1] = 0  # words outside the lexicon have no entry
        for value, slope, (mean, square) in zip(parameters, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    weights, entries, transitions = parameters
    return LanguageModel(languages, weights, known[lexicon], entries[:-1], transitions)


def _features_of(chunks: list[Pretokens], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of chosen words, numbered through all chunks, in the order chosen."""
    ends = np.cumsum([0, *(len(chunk.begins) for chunk in chunks)])
    parts, sizes = [np.zeros(0, np.int64)], np.zeros(len(which), dtype=np.int64)
    order = np.argsort(which, kind="stable")
    for chunk, low, high in zip(chunks, ends, ends[1:]):
        own = order[(which[order] >= low) & (which[order] < high)]
        if len(own):
            features, sizes[own] = word_features(chunk, which[own] - low)
            parts.append(features)
    flat = np.concatenate(parts)
    starts = np.zeros(len(which), dtype=np.int64)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return gather(flat, starts, sizes)[0], sizes


def _spans(truth: np.ndarray) -> list[np.ndarray]:
    """Places of all words as short spans in a fixed random order."""
    spans = np.array_split(np.arange(len(truth)), max(len(truth) // SPAN_WORDS, 1))
    return [spans[k] for k in np.random.default_rng(0).permutation(len(spans))]


def learn_languages(
    documents: DataFrame, text_column: str = "text", language_column: str = "lang", sample: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """Fit a model to about ``sample`` documents of known language, as many of each language.

    Every language is learnt, from ``LEAST_DOCUMENTS`` at least where it has
    as many. A document longer than ``SAMPLE_CHARACTERS`` lends one passage
    of that length. Rows are chosen by a hash of their text before any text
    moves, so equal texts count once. Null texts and languages are not learnt.
    """
    text, language = F.col(text_column), F.col(language_column)
    known = documents.where(text.isNotNull() & language.isNotNull()).select(
        text.alias("text"), language.alias("lang"), F.pmod(F.xxhash64(text), F.lit(1 << 30)).alias("place")
    )
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return fit([], [])
    each = max(-(-sample // len(sizes)), LEAST_DOCUMENTS)
    reach = F.create_map(*(F.lit(x) for row in sizes for x in (row["lang"], (1 << 30) * min(1.0, 2 * each / row["count"]))))
    begin = F.pmod(F.col("place"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    passage = F.col("text").substr(begin.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text")
    near = known.where(F.col("place") < reach[F.col("lang")]).select("lang", "place", passage)
    near = near.groupBy("lang", "place").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("place")
    rows = near.withColumn("number", F.row_number().over(order)).where(F.col("number") <= each).toPandas()
    rows = rows.sort_values(["lang", "place"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def detect_language(text: Column, model: LanguageModel) -> Column:
    """``lang`` with the largest share of a text's letters, and that share as ``score``.

    A null text or one without letters is ``und`` with score 0.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    @F.arrow_udf("lang string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        shares = np.zeros((len(texts), len(model.languages)))
        for chunk in letter_words(texts.to_pylist()):
            letters = (chunk.ends - chunk.begins)[:, None] * model.word_probabilities(chunk)
            for k in range(len(model.languages)):
                shares[:, k] += np.bincount(chunk.row, letters[:, k], len(texts))
        total = shares.sum(axis=1)
        best = np.where(total > 0, shares.argmax(axis=1), len(names) - 1)
        score = np.minimum(shares.max(axis=1) / np.maximum(total, 1e-9), 1)
        give_back()
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return detect.asNondeterministic()(text)  # else a filter on the result would run it twice


def label_words(text: str, model: LanguageModel) -> list[tuple[str, str]]:
    """Every word of a text, lower-cased, with its language."""
    labelled = []
    for chunk in letter_words([text]):
        best = model.word_probabilities(chunk).argmax(axis=1)
        labelled += zip(chunk.strings(np.arange(len(best))), (model.languages[k] for k in best))
    return labelled


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four in five of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    kept = held_out(F.col("doc_id"))
    model = learn_languages(documents.where(~kept))
    found = documents.select("doc_id", kept.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
