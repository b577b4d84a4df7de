"""Default filling, business rules and the schema gate.

Order matters and is kept: defaults are filled before the rules run, so a
null subscriber count survives as 0; rules run after per-listing
de-duplication in silver and after the merge in gold.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.contracts import REQUIRED, gold_columns, silver_columns
from forumlake.functions.text import has_visible_char, non_empty

# Null fill values, applied to whichever of these columns a frame has.
EMPTY_TEXT_DEFAULTS = ["community_name", "title", "description", "created_date", "creator_name"]
ZERO_DEFAULTS = [
    "subscribers", "posts_count", "comments_count", "users_active_week",
    "score", "num_comments", "upvotes", "downvotes",
]
FALSE_DEFAULTS = ["is_nsfw", "featured_community", "featured_local"]
UNKNOWN_DEFAULTS = ["instance"]


#: What each entity's rows must satisfy, by column.
ROW_RULES = {
    "posts": {"community_name": has_visible_char, "url": non_empty},
    "communities": {"community_name": has_visible_char, "url": non_empty, "subscribers": lambda count: count >= 0},
}


class SchemaGateError(ValueError):
    """Raised when columns break the contract; names every one of them."""


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls with each column's default; ``url``, ``body``, ids stay null."""
    cols = set(df.columns)
    fills: dict[str, Column] = {}
    for names, value in (
        (EMPTY_TEXT_DEFAULTS, F.lit("")),
        (ZERO_DEFAULTS, F.lit(0).cast("bigint")),
        (FALSE_DEFAULTS, F.lit(False)),
        (UNKNOWN_DEFAULTS, F.lit("unknown")),
    ):
        for n in names:
            if n in cols:
                fills[n] = F.coalesce(F.col(n), value)
    if "sources" in cols:
        fills["sources"] = F.coalesce(F.col("sources"), F.array().cast("array<string>"))
    return df.withColumns(fills) if fills else df


def satisfies_rules(entity: str, keep_text_posts: bool = False, column: Callable[[str], Column] = F.col) -> Column:
    """Whether a row passes its entity's rules; an unknown outcome counts as a failure.

    ``keep_text_posts`` lets posts through that have no URL. ``column`` finds
    a rule's column where a frame names it differently.
    """
    waived = {"url"} if keep_text_posts and entity == "posts" else set()
    checks = [F.coalesce(rule(column(name)), F.lit(False)) for name, rule in ROW_RULES[entity].items() if name not in waived]
    return reduce(and_, checks)


def contract_breaches(df: DataFrame, entity: str, gold: bool = False) -> dict[str, str]:
    """Required columns that are absent or hold another type, from the schema alone."""
    columns = dict(gold_columns(entity) if gold else silver_columns(entity))
    wanted = {name: columns[name] for name in REQUIRED[entity] + ["sources"] * gold}
    found = dict(df.dtypes)
    alike = {"int": "bigint"}
    return {
        name: f"{found.get(name, 'absent')} instead of {kind}"
        for name, kind in wanted.items()
        if alike.get(found.get(name), found.get(name)) != kind
    }


def require_contract(df: DataFrame, entity: str, gold: bool = False) -> None:
    """Stop a build whose rows don't have the contract's columns; runs no job."""
    if breaches := contract_breaches(df, entity, gold):
        listed = "; ".join(f"{name} ({what})" for name, what in breaches.items())
        raise SchemaGateError(f"{entity} rows break their contract: {listed}")


def quality_gate(df: DataFrame, entity: str, gold: bool = False, keep_text_posts: bool = False) -> DataFrame:
    """Rows that pass the rules, once the frame is known to keep the contract."""
    require_contract(df, entity, gold)
    return df.where(satisfies_rules(entity, keep_text_posts))
