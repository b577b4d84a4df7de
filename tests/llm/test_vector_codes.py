"""Codes, errors and codebooks against a plain computation over all pairs."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from forumlake.llm import vector_codes


def plain_codes(ids, vectors, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks, with every point compared to every entry."""
    vectors = np.floor(256 * np.asarray(vectors, dtype=np.float64)).astype(np.int64)
    first = np.argsort(ids, kind="stable")[:entries]
    codes, errors, books = [], np.zeros(len(ids), dtype=np.int64), []
    for part in np.split(vectors, parts, axis=1):
        book = part[first].copy()
        for step in range(rounds + 1):
            distances = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for k in np.unique(nearest) if step < rounds else ():
                own = part[nearest == k]
                book[k] = [int(x) // len(own) for x in own.sum(axis=0)]
        codes.append(nearest)
        errors += distances.min(axis=1)
        books.append(book)
    return ["".join(f"{x:02x}" for x in code) for code in zip(*codes)], errors.tolist(), books


def test_every_embedding(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    codes, errors, books = plain_codes(table["vec_id"].to_numpy(), np.stack(table["embedding"].to_numpy()))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    sums = {}
    for label, error in zip(table["label"], errors):
        sums[label] = sums.get(label, 0) + error
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.embedding_codes(spark, folder).collect()}
    want = {i: (c, e, sums[label], digest) for i, c, e, label in zip(table["vec_id"].tolist(), codes, errors, table["label"])}
    assert got == want


@pytest.mark.parametrize("block", [3, 128])
def test_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK_POINTS", block)
    rng = np.random.default_rng(2)
    points = rng.normal(scale=3, size=(150, 32)).round(1)
    points[40:90] = points[3]  # many ties
    rows = [(k if k != 77 else 76, points[k].tolist(), None if k % 5 == 0 else f"l{k % 3}", "x") for k in range(150)]
    usable = len(rows)
    nan, inf = float("nan"), float("inf")
    rows += [(-1, None, "l1", "x"), (-2, [nan] * 32, None, "x"), (-3, [None] + [1.0] * 31, "l1", "x"), (-4, [inf] * 32, "l1", "x")]
    rows += [(900, [1.0] * 31, "l1", "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, code string").repartition(4)
    codes, errors, books = plain_codes(np.array([r[0] for r in rows[:usable]]), points, entries=9)
    found = vector_codes.compress(df, carry=("label",), entries=9)
    order = lambda row: tuple(map(str, row))
    want = [(r[0], r[2], c, e) for r, c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, found.rows.collect()), key=order) == sorted(want, key=order)
    assert all((a == b).all() for a, b in zip(found.codebooks, books, strict=True))
    totals = vector_codes.with_group_total(found.rows, "label", "error", "label_error").collect()
    assert len(totals) == usable
    assert {r.label_error for r in totals if r.label is None} == {sum(e for r, e in zip(rows, errors) if r[2] is None)}


def test_empty_and_few_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none = vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema), carry=("label",))
    assert none.rows.collect() == []
    few = vector_codes.compress(spark.createDataFrame([(None, [0.5] * 20, 1), (2, [-0.5] * 20, 1)], schema))
    assert sorted(r.error for r in few.rows.collect()) == [0, 0]


def test_points_near_on_the_curve_are_near_in_space():
    grid = np.stack(np.meshgrid(np.arange(8), np.arange(8), np.arange(8)), axis=-1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert steps.mean() < 1.3
