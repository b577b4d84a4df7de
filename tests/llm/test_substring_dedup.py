"""Removal of repeated passages against a direct count of every window."""

from __future__ import annotations

import hashlib
import random
import re

from forumlake.llm import substring_dedup, words


def plain(rows, window):
    """Each row's words, number removed and digest, by comparing all windows of all documents."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, own in split:
        for k in range(len(own) - window + 1):
            at = tuple(own[k : k + window])
            least[at] = min(least.get(at, 2**63), 2**62 if i is None else i)
    out = []
    for i, own in split:
        gone = set()
        for k in range(len(own) - window + 1):
            if least[tuple(own[k : k + window])] < (2**62 if i is None else i):
                gone |= set(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out.append((i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)] + ["é", "straße", "語", "a" * 300]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [text(40) for _ in range(4)]
    rows = [(i, "\n".join([text(rng.randrange(30)), rng.choice(shared), text(rng.randrange(30))])) for i in range(150)]
    rows += [(i, shared[0]) for i in range(200, 260)]
    rows += [(300, None), (301, ""), (302, " \t\r\n\x0b\x0c "), (None, shared[1]), (None, text(50)), (303, "one")]
    rows += [(5, text(60)), (5, rows[5][1]), (304, "  x\x1cy " * 30), (305, "same " * 500), (306, "same " * 40)]
    rows += [(-7, rows[40][1]), (307, text(30_000)), (308, shared[2] + " " + text(20_000) + " " + shared[3])]
    return rows


def test_matches_a_direct_count(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, first int")
    got = substring_dedup.drop_repeated_passages(df.repartition(5))
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == plain(rows, 13)


def test_kept_text_has_the_kept_words_and_its_own_spacing(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, id int")
    for row in substring_dedup.drop_repeated_passages(df, carry=["id"]).collect():
        assert hashlib.sha256(b" ".join(row.kept_text.encode().split())).hexdigest() == row.kept_sha256
        assert row.n_removed or row.kept_text == (rows[row.id][1] or "")
    assert substring_dedup.drop_repeated_passages(df.limit(0)).collect() == []


def test_long_texts_are_cut_into_overlapping_sections():
    import pyarrow as pa

    text = " ".join(f"v{n}" for n in range(5000)) + " " + "long" * 1000 + " end"
    seen = set()
    for _, chunk in words.word_chunks(words.utf8(pa.array([text, None, "b c"])), overlap=12, limit=2000):
        for k in range(len(chunk.section) - 12):
            if chunk.section[k] == chunk.section[k + 12]:
                seen.add((int(chunk.position[k]), chunk.data[chunk.starts[k] : chunk.starts[k + 13]].tobytes()))
    split = text.encode().split()
    assert seen == {(k, b" ".join(split[k : k + 13]) + b" ") for k in range(len(split) - 12)}
