"""Measures against plain Python, and verdicts on labelled documents."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from forumlake.llm import line_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_python(spark, odd_texts):
    texts = odd_texts[:5] + odd_texts[6:400]
    texts += ["a b c d e a b c d e a b", "x " * 60, "one two three four five six\n" * 3, "\n\n a \n a \n\r\n a ", "é🙂 ü|# <>\x1cx " * 7]
    df = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in line_rules.clean_lines(df).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        own = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert own == plain(text), text
        assert not (r.base_failed and r.kept)
    assert line_rules.clean_lines(df.limit(0)).collect() == []


def test_lines_that_fail_are_removed(spark):
    good = "The river rose in the night and took the lower bridge with it.\nNobody was hurt."
    bad = ["Home | News | Sport | Contact", "BUY!! NOW!! HERE!! CHEAP!!", "We use cookies on this page.", "Menu", "a### b%%% c&&& d$$$"]
    df = spark.createDataFrame([(0, "\n".join([bad[0], good, *bad[1:]])), (1, "\n".join(bad * 2))], "doc_id long, text string")
    kept, rejected = line_rules.clean_lines(df, min_kept_share=0.4).orderBy("doc_id").collect()
    assert kept.cleaned_text == good and kept.kept
    assert rejected.cleaned_text == "" and not rejected.kept


def test_short_sentences_may_end_in_blanks_and_quotes(spark):
    lines = ["Yes, he did." + " " * 30, "Yes, he did." + "\t" * 12 + "\r", "(He did.)" + "'" * 15, "He did" + " " * 30]
    df = spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")
    assert line_rules.clean_lines(df).head().cleaned_text.split("\n") == lines[:3]


def test_verdicts_follow_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = line_rules.document_rules(spark, folder).join(labels, "doc_id").groupBy("quality")
    share = {r.quality: r.kept for r in judged.agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1
