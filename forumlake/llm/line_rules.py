"""Cleaning of web text line by line, in DataFrame functions only.

Each line must pass rules on punctuation, navigation and boilerplate. Lines
that fail are removed, and a document that loses too much of its text with
them is rejected, as is one that is very short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_KEPT_SHARE = 0.5  # of the letters in lines
FRAGMENT_WORDS = 5  # a shorter line must end like a sentence
FURNITURE_WORDS = 25  # a longer line may mention what menus and footers say
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

#: A sentence's end, maybe within quotes or brackets and before white space.
SENTENCE_END = r"""[.!?:;…。！？]["'»”’)\]]*\s*$"""
SHOUTED_MARKS = "!!"
#: Separators between the short items of a menu.
MENU_SEPARATORS = r"[|»›•]"
#: Phrases of page furniture.
BOILERPLATE = (
    r"(?i)\b(javascript|cookies?|privacy policy|terms of (use|service)|all rights reserved|sign (in|up)|log ?in|"
    r"subscribe|newsletter|click here|read more|lorem ipsum|copyright|licensed under|released under)\b"
)


def words_of(text: Column) -> Column:
    """Words of a text: what lies between spaces and the control characters tab to carriage return."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def passes_rules(line: Column, words: Column) -> Column:
    """Whether a line of so many words reads like prose. Blank lines pass."""
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    shouts = (F.length(line) - F.length(F.replace(line, F.lit(SHOUTED_MARKS), F.lit("")))) / len(SHOUTED_MARKS)
    items = F.size(F.split(line, MENU_SEPARATORS)) - 1
    return (words == 0) | (
        ((words >= FRAGMENT_WORDS) | line.rlike(SENTENCE_END))
        & (5 * symbols <= words)
        & (10 * shouts <= words)
        & (~line.rlike(MENU_SEPARATORS) | (5 * items <= words))
        & ((words > FURNITURE_WORDS) | ~line.rlike(BOILERPLATE))
    )


def clean_lines(
    documents: DataFrame, text_column: str = "text", min_kept_share: float = MIN_KEPT_SHARE
) -> DataFrame:
    """Add ``cleaned_text``, the measures behind the verdict, and ``kept``.

    Measures: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in runs of five that occur twice or more
    in the text) and ``base_failed`` (too short or too repetitive). A null
    text counts as empty and is rejected. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.struct(line.alias("line"), F.size(words_of(line)).alias("words"))
    )
    filled = F.filter(F.col("_lines"), lambda line: line["words"] > 0)["line"]
    passed = F.filter(F.col("_lines"), lambda line: passes_rules(line["line"], line["words"]))["line"]
    letters = F.length(F.translate(text, SPACES, "")).cast("bigint")
    split = _computed_once(documents, {"_words": words_of(text), "_lines": lines})
    measured = _computed_once(
        split,
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": letters,
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": (F.size(filled) - F.size(F.array_distinct(filled))).cast("bigint"),
            "n_repeat_words": _repeated_words(F.col("_words")),
            "cleaned_text": F.array_join(passed, "\n"),
        },
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.length(F.translate("cleaned_text", SPACES, ""))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_kept_share * F.col("word_chars")))
        .drop("_words", "_lines")
    )


def _computed_once(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns so that later filters and columns read them instead of computing them again."""
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select(*(F.col(f"`{name}`") for name in frame.columns if name not in columns), F.inline(F.array(row)))


def _repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in runs of ``window`` words found twice or more.

    Hashes of the runs tell the texts without any repeated run; only the
    others compare the runs themselves.
    """
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(1), F.size(words) - window + 1)).otherwise(
        F.array().cast("array<int>")
    )
    hashes = F.transform(starts, lambda k: F.xxhash64(*(F.element_at(words, k + i) for i in range(window))))
    runs = F.array_sort(
        F.transform(starts, lambda k: F.struct(F.array_join(F.slice(words, k, window), " ").alias("run"), k.alias("at")))
    )
    neighbours = F.arrays_zip(runs.alias("a"), F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))).alias("b"))
    again = F.filter(neighbours, lambda pair: pair["a"]["run"] == pair["b"]["run"])
    places = F.array_sort(
        F.array_distinct(F.flatten(F.transform(again, lambda pair: F.array(pair["a"]["at"], pair["b"]["at"]))))
    )
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda state, at: F.struct(
            (at + window).alias("end"),
            (state["total"] + at + window - F.greatest(at, state["end"])).alias("total"),
        ),
        lambda state: state["total"],
    )
    count = F.greatest(F.size(words) - window + 1, F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) < count, covered).otherwise(F.lit(0)).cast("bigint")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return clean_lines(documents).drop("text", "cleaned_text")
