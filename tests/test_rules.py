"""Edge cases of parsing, the quality gate and connected components."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forumlake.functions.time import parse_iso
from forumlake.operators.bronze import parse_payloads
from forumlake.operators.graph import connected_components
from forumlake.operators.quality import SchemaGateError, quality_gate
from forumlake.session import prepare


def test_a_payload_is_exactly_one_json_value(spark):
    key = "a.example/posts/hot/year=2025/month=01/day=02/hour=03/data.json"
    cases = {
        '{"posts":[]}': True, ' {"a":1,"a":2} ': True, "[1,2]": True, '"x"': True,
        '{"posts":[]}]': False, '{"posts":[]}] junk': False, "1],[2": False, "1,2": False, "": False, '{"posts":[': False,
        '1,"end of payload"': False,
    }
    prepare(spark)  # repeated keys are allowed
    df = spark.createDataFrame([(key, payload) for payload in cases], "file_key string, payload string")
    assert {r.payload: r.parseable for r in parse_payloads(df).select("payload", "parseable").collect()} == cases


def test_only_iso_times_parse(spark):
    good = ["2025-01-02", "2025-01-02T03:04:05", "2025-01-02T03:04:05.123456Z", "2025-01-02 03:04:05+05:30", "2025-01-02T03:04:05-02:00"]
    bad = ["2025-01-02T03:04:05PST", "2025-01-02T03:04:05 Europe/Paris", "2025-01-02T3:4", "2025", "junk", "", None, "2025-13-02"]
    df = spark.createDataFrame([(x,) for x in good + bad], "text string")
    parsed = [r[0] is not None for r in df.select(parse_iso(F.col("text"))).collect()]
    assert parsed == [True] * len(good) + [False] * len(bad)


def test_the_gate_names_every_breach(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/silver_posts.parquet")
    broken = posts.drop("title", "score").withColumn("post_id", F.col("post_id").cast("string"))
    with pytest.raises(SchemaGateError) as error:
        quality_gate(broken, "posts")
    assert all(name in str(error.value) for name in ("title", "score", "post_id"))


def test_a_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(150)] + [(200, 200), (300, 301)], "src long, dst long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(151), 0), 200: 200, 300: 300, 301: 300}
