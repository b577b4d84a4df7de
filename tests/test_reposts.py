"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest

from forumlake.operators.similarity import likely_pairs, similar_sets
from forumlake.plans import reposts


def plain_words(text):
    kept = [c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text.lower()]
    return "".join(kept).split(" ")


def all_pairs(posts):
    """``posts`` are ``(post_id, first_seen, text)``."""
    sets = []
    for post_id, seen, text in posts:
        words = [word for word in plain_words(text or "") if word]
        if len(words) >= 20:
            sets.append(((seen, post_id), set(zip(words, words[1:], words[2:]))))
    sets.sort(key=lambda x: x[0])
    out = {}
    for k, (own, triples) in enumerate(sets):
        for other, earlier in sets[:k]:
            if min(len(triples), len(earlier)) * 5 >= max(len(triples), len(earlier)) * 4:
                shared, total = len(triples & earlier), len(triples | earlier)
                if shared * 5 >= total * 4:
                    out[own[1]] = (other[1], shared / total)
                    break
    return out


def found(frame):
    rows = frame.collect()
    assert len({r.post_id for r in rows}) == len(rows)
    return {r.post_id: (r.original_post_id, r.similarity) for r in rows}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_post(spark, request, which):
    folder = request.getfixturevalue(which)
    table = spark.read.parquet(f"{folder}/silver_posts.parquet").toPandas()
    table = table[table.post_id.notna() & (table.post_id != 0)].sort_values(["snapshot_hour", "source_file", "pos"])
    posts = [(int(i), own.snapshot_hour.min(), own.body.iloc[-1]) for i, own in table.groupby("post_id")]
    want = all_pairs(posts)
    assert want
    assert found(reposts.reposted_texts(spark, folder)) == want


def test_a_common_phrase_brings_no_posts_together(spark):
    """Made-up posts that all hold one phrase; some are copied with a word changed."""
    rng = random.Random(3)
    phrase = "please read the rules of this community before you post here again thank you all"
    texts = [phrase + " " + " ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(300)]
    texts += [" ".join(text.split()[:-1] + ["other"]) for text in texts[:40]] + [texts[3].upper().replace(" ", " - ")] * 20
    texts += [None, "", phrase, "one two " * 30, "one two " * 40]
    start = dt.datetime(2025, 1, 1)
    posts = [(k, start + dt.timedelta(hours=rng.randrange(50)), text) for k, text in enumerate(texts)]
    df = spark.createDataFrame(posts, "post_id long, first_seen timestamp, text string").repartition(3)
    got = found(reposts.near_copies(df))
    assert got == all_pairs(posts) and len(got) >= 60
    triples = reposts.word_triples(reposts.words_of(df.text)).alias("elements")
    assert similar_sets(df.where("post_id < 300").select(df.post_id.alias("id"), triples), 80).count() == 0
    assert reposts.near_copies(df.limit(0)).collect() == []


def test_chance_brings_few_sets_together(spark):
    """Made-up sets from few elements: most pairs share a rare one, and only near copies are compared whole."""
    rng = random.Random(5)
    sets = [set(rng.sample(range(4000), rng.choice([1, 2, 5, 19, 20, 21, 40, 60, 100, 200]))) for _ in range(400)]
    for own in sets[:200]:
        changed = rng.randrange(len(own) // 5 + 1)
        kept = set(rng.sample(sorted(own), len(own) - changed))
        sets.append(kept | set(rng.sample(range(4000), rng.randrange(changed + 1))))
    df = spark.createDataFrame([(k, sorted(own)) for k, own in enumerate(sets)], "id long, elements array<long>")
    want = {
        (k, j, len(own & other), len(own | other))
        for j, other in enumerate(sets) for k, own in enumerate(sets[:j]) if len(own & other) * 5 >= len(own | other) * 4
    }
    assert len(want) > 100
    assert {tuple(r) for r in similar_sets(df, 80).collect()} == want
    large = df.where("size(elements) >= 40")
    assert likely_pairs(large, 80).count() < 300
