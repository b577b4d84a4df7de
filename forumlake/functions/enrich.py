"""Enrichment columns for posts and communities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.functions.text import IMAGE_URL, code_points


def engagement_ratio(upvotes: Column, downvotes: Column) -> Column:
    """Share of upvotes; nulls count as 0 and a zero total gives 0.5."""
    up = F.coalesce(upvotes, F.lit(0))
    total = up + F.coalesce(downvotes, F.lit(0))
    return F.when(total == 0, F.lit(0.5)).otherwise(F.try_divide(up.cast("double"), total))


def comment_density(num_comments: Column, score: Column) -> Column:
    """Comments per point of score, the score floored at 1; nulls count as 0."""
    return F.coalesce(num_comments, F.lit(0)).cast("double") / F.greatest(
        F.coalesce(score, F.lit(0)), F.lit(1)
    )


def content_type(url: Column) -> Column:
    """``text`` without a URL, ``image`` for an image extension, else ``link``."""
    return (
        F.when(url.isNull() | (url == ""), F.lit("text"))
        .when(url.rlike(IMAGE_URL), F.lit("image"))
        .otherwise(F.lit("link"))
    )


def body_length(body: Column) -> Column:
    return code_points(body)


def is_active(users_active_week: Column, threshold: int = 10) -> Column:
    """Strictly more weekly users than ``threshold``; null counts as 0."""
    return F.coalesce(users_active_week, F.lit(0)) > F.lit(threshold)
