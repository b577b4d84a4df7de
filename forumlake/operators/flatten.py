"""Flattening listing views into typed base columns.

Field rules follow the raw models' optional keys:

* ids: an absent key gives 0, a JSON null (or a non-integer) gives null;
* counts and flags: absent gives 0 / false; a JSON null or a value of the
  wrong JSON type is null here and filled later (so null profiles see it);
* text that defaults to ``''`` (titles, names, published) is never null;
* ``body``, ``url``, ``icon`` and ``banner`` stay null when absent or null.

A null ``counts`` or ``creator`` object reads as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.contracts import COMMUNITY_BASE, POST_BASE
from forumlake.functions.time import parse_iso


def node(v: Column, path: str) -> Column:
    """The JSON value at ``path``; SQL null when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(node(v, path))


def json_int(v: Column, path: str, absent: Column | None = None) -> Column:
    """An integer field: ``absent`` when the key is missing, null unless a JSON integer."""
    x = node(v, path)
    value = F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", "bigint"))
    return value if absent is None else F.when(x.isNull(), absent).otherwise(value)


def json_bool(v: Column, path: str) -> Column:
    """A flag: false when absent, null unless a JSON boolean."""
    x = node(v, path)
    value = F.when(F.schema_of_variant(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
    return F.when(x.isNull(), F.lit(False)).otherwise(value)


def json_text(v: Column, path: str) -> Column:
    """A text field; null when absent or JSON null."""
    x = node(v, path)
    return F.when(~F.is_variant_null(x), F.try_variant_get(x, "$", "string"))


def text_or_empty(v: Column, path: str) -> Column:
    return F.coalesce(json_text(v, path), F.lit(""))


def non_empty_object(v: Column, path: str) -> Column:
    """True when ``path`` holds an object with at least one key."""
    return F.coalesce(F.size(F.try_variant_get(v, path, "map<string,variant>")) > 0, F.lit(False))


def valid_post_view(view: Column) -> Column:
    """A post view needs non-empty ``post`` and ``community`` objects."""
    return non_empty_object(view, "$.post") & non_empty_object(view, "$.community")


def post_fields(view: Column) -> dict[str, Column]:
    zero = F.lit(0).cast("bigint")
    return {
        "post_id": json_int(view, "$.post.id", zero),
        "title": text_or_empty(view, "$.post.name"),
        "body": json_text(view, "$.post.body"),
        "url": json_text(view, "$.post.url"),
        "community_id": json_int(view, "$.community.id", zero),
        "community_name": text_or_empty(view, "$.community.name"),
        "creator_id": json_int(view, "$.creator.id", zero),
        "published_date": text_or_empty(view, "$.post.published"),
        "score": json_int(view, "$.counts.score", zero),
        "num_comments": json_int(view, "$.counts.comments", zero),
        "upvotes": json_int(view, "$.counts.upvotes", zero),
        "downvotes": json_int(view, "$.counts.downvotes", zero),
        "creator_name": text_or_empty(view, "$.creator.name"),
        "is_nsfw": json_bool(view, "$.post.nsfw"),
        "featured_community": json_bool(view, "$.post.featured_community"),
        "featured_local": json_bool(view, "$.post.featured_local"),
    }


def community_name_of(view: Column) -> Column:
    """The community's name; null when absent, null or empty (such views are dropped)."""
    name = json_text(view, "$.community.name")
    return F.when(name != "", name)


def community_fields(view: Column, host: Column) -> dict[str, Column]:
    zero = F.lit(0).cast("bigint")
    name = community_name_of(view)
    title = json_text(view, "$.community.title")
    return {
        "community_name": name,
        "title": F.when(title.isNull() | (title == ""), name).otherwise(title),
        "description": text_or_empty(view, "$.community.description"),
        "subscribers": json_int(view, "$.counts.subscribers", zero),
        "is_nsfw": json_bool(view, "$.community.nsfw"),
        "url": text_or_empty(view, "$.community.actor_id"),
        "published_date": text_or_empty(view, "$.community.published"),
        "instance": host,
        "posts_count": json_int(view, "$.counts.posts", zero),
        "comments_count": json_int(view, "$.counts.comments", zero),
        "users_active_week": json_int(view, "$.counts.users_active_week", zero),
        "icon": json_text(view, "$.community.icon"),
        "banner": json_text(view, "$.community.banner"),
    }


def flatten_posts(views: DataFrame, keep: list[str]) -> DataFrame:
    """Drop malformed views and flatten the rest into the 16 post base columns."""
    view = F.col("view")
    fields = post_fields(view)
    return views.where(valid_post_view(view)).select(
        *keep, *[fields[n].cast(t).alias(n) for n, t in POST_BASE]
    )


def first_of_each_name(views: DataFrame) -> DataFrame:
    """Keep the lowest ``pos`` of each exact community name within a listing.

    Runs on the listing array before it is exploded, so the de-duplication
    needs no shuffle: an element is kept when its name first occurs at its own
    position. Listing pages are bounded by the feed's page size.
    """
    names = F.transform(F.col("listing"), lambda v: community_name_of(v))
    return views.withColumn("_names", names)


def flatten_communities(views: DataFrame, keep: list[str]) -> DataFrame:
    """Drop nameless views, keep each name's first view, flatten to 13 columns.

    ``views`` must carry ``_names`` (see :func:`first_of_each_name`).
    """
    view = F.col("view")
    fields = community_fields(view, F.col("host"))
    name = fields["community_name"]
    first = F.array_position(F.col("_names"), name) == F.col("pos") + 1
    return views.where(name.isNotNull() & first).select(
        *keep, *[fields[n].cast(t).alias(n) for n, t in COMMUNITY_BASE]
    )


# JSON paths of the base columns, by the type that their values must have.
POST_PATHS = {
    "STRING": {
        "title": "$.post.name", "body": "$.post.body", "url": "$.post.url", "community_name": "$.community.name",
        "creator_name": "$.creator.name", "published_date": "$.post.published",
    },
    "BIGINT": {
        "post_id": "$.post.id", "community_id": "$.community.id", "creator_id": "$.creator.id",
        "score": "$.counts.score", "num_comments": "$.counts.comments", "upvotes": "$.counts.upvotes",
        "downvotes": "$.counts.downvotes",
    },
    "BOOLEAN": {
        "is_nsfw": "$.post.nsfw", "featured_community": "$.post.featured_community",
        "featured_local": "$.post.featured_local",
    },
    "OBJECT": {"creator": "$.creator", "counts": "$.counts"},
}
COMMUNITY_PATHS = {
    "STRING": {
        "community_name": "$.community.name", "title": "$.community.title", "description": "$.community.description",
        "url": "$.community.actor_id", "published_date": "$.community.published", "icon": "$.community.icon",
        "banner": "$.community.banner",
    },
    "BIGINT": {
        "subscribers": "$.counts.subscribers", "posts_count": "$.counts.posts", "comments_count": "$.counts.comments",
        "users_active_week": "$.counts.users_active_week",
    },
    "BOOLEAN": {"is_nsfw": "$.community.nsfw"},
    "OBJECT": {"counts": "$.counts"},
}


def view_faults(view: Column, entity: str) -> Column:
    """Names of the columns whose value in a view has the wrong JSON type, and ``published_date`` if it is no time.

    Absent and null values are fine, but for the publication time.
    """
    paths = POST_PATHS if entity == "posts" else COMMUNITY_PATHS
    faults = []
    for wanted, columns in paths.items():
        for name, path in columns.items():
            found = json_type(view, path)
            wrong = ~(found.startswith(wanted) | (found == "VOID"))
            if name == "published_date":
                wrong = F.coalesce(wrong, F.lit(False)) | parse_iso(text_or_empty(view, path)).isNull()
            faults.append(F.when(wrong, F.lit(name)))
    return F.array_compact(F.array(*faults))


def kept_views(listing: Column, entity: str) -> Column:
    """The views of a listing that become rows: whole posts, or the first view of each community name."""
    if entity == "posts":
        return F.filter(listing, valid_post_view)
    names = F.transform(listing, community_name_of)
    return F.filter(listing, lambda view, k: F.array_position(names, community_name_of(view)) == k + 1)


def listing_faults(listing: Column, entity: str) -> Column:
    """Every column at fault in any kept view of a listing, once each, in ascending order."""
    return F.array_sort(
        F.array_distinct(F.flatten(F.transform(kept_views(listing, entity), lambda view: view_faults(view, entity))))
    )
