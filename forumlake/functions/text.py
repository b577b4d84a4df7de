"""String predicates with Unicode semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not Unicode White_Space; Spark's trim only strips spaces.
NON_WHITESPACE = r"\P{IsWhite_Space}"
# Image URLs: one of these extensions, case-sensitive, at the very end (\z, so a
# trailing newline does not match).
IMAGE_URL = r"\.(jpg|jpeg|png|gif|webp)\z"


def has_visible_char(c: Column) -> Column:
    """True when the string holds at least one non-whitespace character."""
    return F.coalesce(c.rlike(NON_WHITESPACE), F.lit(False))


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def code_points(c: Column) -> Column:
    """Number of Unicode code points, 0 for null."""
    return F.length(F.coalesce(c, F.lit(""))).cast("bigint")


def first_path_segment(path: Column) -> Column:
    return F.split_part(path, F.lit("/"), F.lit(1))


def words_of(text: Column) -> Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")
