"""Fingerprints and groups against a plain all-pairs computation."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from forumlake.llm import simhash


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Least id reachable for each distinct fingerprint, by union of all near pairs."""
    parent = dict(prints)
    values = np.array(list(prints), dtype=np.uint64)
    root = {int(v): int(v) for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 3]:
            a, b = find(int(v)), find(int(w))
            if a != b:
                root[a] = b
    least = {}
    for v in root:
        least[find(v)] = min(parent[v], least.get(find(v), 2**63))
    return {v: least[find(v)] for v in root}


def made_up_rows():
    rng = random.Random(2)
    vocabulary = [f"Wort{n}" for n in range(200)] + ["É", "x\x1cy"]
    rows = []
    for k in range(80):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 40, 300]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), rng.choice([" ", "\n\t "]).join(copy)))
    long = " ".join(rng.choice(vocabulary) for _ in range(400_000))
    return rows + [(2000, None), (2001, ""), (2002, " \t"), (None, rows[5][1]), (3, rows[9][1]), (3, rows[9][1]), (2003, long)]


@pytest.mark.parametrize("block", [simhash.BLOCK, 3])
def test_groups_equal_all_pairs(spark, block):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, id string, cell int")
    got = simhash.near_duplicates(df.repartition(3), block=block).collect()
    prints = {}
    for i, text in rows:
        own = plain_fingerprint(text)
        prints[own] = min(prints.get(own, 2**63 - 1), 2**63 - 1 if i is None else i)
    least = plain_components(prints)
    want = [(i, f"{plain_fingerprint(t):016x}", least[plain_fingerprint(t)]) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def test_rows_without_an_id_do_not_join_other_groups(spark):
    rng = random.Random(3)

    def near_pair():
        """A made-up text and a copy whose fingerprint differs in one to three bits."""
        words = [f"w{rng.randrange(10_000)}" for _ in range(300)]
        text = " ".join(words)
        for k in range(300):
            copy = " ".join([*words[:k], "changed", *words[k + 1 :]])
            if 1 <= (plain_fingerprint(text) ^ plain_fingerprint(copy)).bit_count() <= 3:
                return text, copy

    (a, near_a), (b, near_b), (c, near_c), (d, _) = (near_pair() for _ in range(4))
    rows = [(5, a), (None, near_a), (9, b), (None, near_b), (None, c), (None, near_c), (None, d), (9, "another text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()} == {
        (f"{plain_fingerprint(text):016x}", least)
        for text, least in zip([text for _, text in rows], [5, 5, 9, 9, None, None, None, 9])
    }
    kept = [(r.doc_id, r.text) for r in simhash.first_of_each_group(df).collect()]
    assert len(kept) == 5 and {(5, a), (9, b), (None, d), (9, "another text")} < set(kept)


@pytest.mark.parametrize("block", [simhash.BLOCK, 20])
def test_links_connect_dense_fingerprints(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = {int(c) for c in centres} | {0, 2**64 - 1}
    for c in centres:
        for _ in range(40):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            values.add(int(c) ^ sum(1 << int(b) for b in flips))
    prints = {v: k for k, v in enumerate(sorted(values))}
    df = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v, k) for v, k in prints.items()], "fingerprint long, id long")
    links = simhash.similar_fingerprints(df, block=block)
    found = {r.vertex: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    least = plain_components(prints)
    assert {k: found.get(k, k) for k in prints.values()} == {prints[v]: least[v] for v in prints}
