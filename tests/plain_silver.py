"""A plain-Python statement of the silver build, used as a test oracle.

It reads snapshot files row by row with the json module and applies the
silver rules literally; tests compare the Spark build against it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

KEY = re.compile(r"^([^/]*)/([^/]*)/([^/]*)/year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})/([^/]*)$")
IMAGE = re.compile(r"\.(jpg|jpeg|png|gif|webp)\Z")
DATE_PREFIX = re.compile(r"^\d{4}-\d{2}-\d{2}")
MISSING = object()


def parse_time(text):
    if not isinstance(text, str) or not DATE_PREFIX.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def loads(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def get(obj, key):
    if not isinstance(obj, dict):
        return MISSING
    return obj.get(key, MISSING)


def as_int(v, absent):
    if v is MISSING:
        return absent
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v


def as_text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def as_flag(v):
    if v is MISSING:
        return False
    return v if isinstance(v, bool) else None


def has_visible(s):
    return any(not ch.isspace() or ch in "\x1c\x1d\x1e\x1f" for ch in s)


def chosen_files(files, entity):
    """(file_key, listing, host, tag, hour) of the files the silver build uses."""
    parts = {}
    for key, payload in files:
        m = KEY.match(key)
        if not m or m.group(2) != entity:
            continue
        hour = dt.datetime(int(m.group(4)), int(m.group(5)), int(m.group(6)), int(m.group(7)))
        parts.setdefault((m.group(1), m.group(3), hour), []).append((key, payload))
    out = []
    for (host, tag, hour), items in parts.items():
        for key, payload in sorted(items):
            ok, doc = loads(payload)
            if not ok:
                continue
            listing = doc.get(entity) if isinstance(doc, dict) else None
            if isinstance(listing, list):
                out.append((key, listing, host, tag, hour))
            break
    return out


def silver_posts(files, as_of, run_id):
    now = parse_time(as_of)
    rows = []
    for key, listing, host, tag, hour in chosen_files(files, "posts"):
        for pos, view in enumerate(listing):
            post, comm = get(view, "post"), get(view, "community")
            if not isinstance(post, dict) or not post or not isinstance(comm, dict) or not comm:
                continue
            creator, counts = get(view, "creator"), get(view, "counts")
            creator = creator if isinstance(creator, dict) else {}
            counts = counts if isinstance(counts, dict) else {}
            r = {
                "post_id": as_int(get(post, "id"), 0),
                "title": as_text(get(post, "name")) or "",
                "body": as_text(get(post, "body")),
                "url": as_text(get(post, "url")),
                "community_id": as_int(get(comm, "id"), 0),
                "community_name": as_text(get(comm, "name")) or "",
                "creator_id": as_int(get(creator, "id"), 0),
                "published_date": as_text(get(post, "published")) or "",
                "score": as_int(get(counts, "score"), 0) or 0,
                "num_comments": as_int(get(counts, "comments"), 0) or 0,
                "upvotes": as_int(get(counts, "upvotes"), 0) or 0,
                "downvotes": as_int(get(counts, "downvotes"), 0) or 0,
                "creator_name": as_text(get(creator, "name")) or "",
                "is_nsfw": bool(as_flag(get(post, "nsfw"))),
                "featured_community": bool(as_flag(get(post, "featured_community"))),
                "featured_local": bool(as_flag(get(post, "featured_local"))),
            }
            if not has_visible(r["community_name"]) or not r["url"]:
                continue
            t = parse_time(r["published_date"])
            up, down = r["upvotes"], r["downvotes"]
            url = r["url"]
            r.update(
                source=f"posts_{tag}",
                created_date=t.strftime("%Y-%m-%d") if t else "",
                processed_at=now.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00",
                engagement_ratio=0.5 if up + down == 0 else up / (up + down),
                comment_density=r["num_comments"] / max(r["score"], 1),
                content_type="text" if not url else ("image" if IMAGE.search(url) else "link"),
                body_length=len(r["body"] or ""),
                age_hours=float(math.trunc((now - t).total_seconds() / 3600)) if t else None,
                source_file=key,
                run_id=run_id,
                snapshot_hour=hour,
                pos=pos,
            )
            rows.append(r)
    return rows


def silver_communities(files, as_of, run_id, threshold=10):
    now = parse_time(as_of)
    rows = []
    for key, listing, host, tag, hour in chosen_files(files, "communities"):
        seen = set()
        for pos, view in enumerate(listing):
            comm, counts = get(view, "community"), get(view, "counts")
            name = as_text(get(comm, "name")) if isinstance(comm, dict) else None
            if not name:
                continue
            if name in seen:
                continue
            seen.add(name)
            counts = counts if isinstance(counts, dict) else {}
            title = as_text(get(comm, "title"))
            r = {
                "community_name": name,
                "title": title if title else name,
                "description": as_text(get(comm, "description")) or "",
                "subscribers": as_int(get(counts, "subscribers"), 0) or 0,
                "is_nsfw": bool(as_flag(get(comm, "nsfw"))),
                "url": as_text(get(comm, "actor_id")) or "",
                "published_date": as_text(get(comm, "published")) or "",
                "instance": host,
                "posts_count": as_int(get(counts, "posts"), 0) or 0,
                "comments_count": as_int(get(counts, "comments"), 0) or 0,
                "users_active_week": as_int(get(counts, "users_active_week"), 0) or 0,
                "icon": as_text(get(comm, "icon")),
                "banner": as_text(get(comm, "banner")),
            }
            if not has_visible(name) or r["subscribers"] < 0 or not r["url"]:
                continue
            t = parse_time(r["published_date"])
            r.update(
                source=f"communities_{tag}",
                created_date=t.strftime("%Y-%m-%d") if t else "",
                processed_at=now.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00",
                description_length=len(r["description"]),
                is_active_community=r["users_active_week"] > threshold,
                age_hours=float(math.trunc((now - t).total_seconds() / 3600)) if t else None,
                source_file=key,
                run_id=run_id,
                snapshot_hour=hour,
                pos=pos,
            )
            rows.append(r)
    return rows


POST_FIELDS = {
    "post_id": ("post", "id", "id"), "body": ("post", "body", "text"), "url": ("post", "url", "text"),
    "community_id": ("community", "id", "id"), "creator_id": ("creator", "id", "id"),
    "score": ("counts", "score", "int"), "num_comments": ("counts", "comments", "int"),
    "upvotes": ("counts", "upvotes", "int"), "downvotes": ("counts", "downvotes", "int"),
    "is_nsfw": ("post", "nsfw", "flag"), "featured_community": ("post", "featured_community", "flag"),
    "featured_local": ("post", "featured_local", "flag"),
}
COMMUNITY_FIELDS = {
    "subscribers": ("counts", "subscribers", "int"), "posts_count": ("counts", "posts", "int"),
    "comments_count": ("counts", "comments", "int"), "users_active_week": ("counts", "users_active_week", "int"),
    "is_nsfw": ("community", "nsfw", "flag"), "icon": ("community", "icon", "text"),
    "banner": ("community", "banner", "text"),
}


def _is_null(view, obj, key, kind):
    o = get(view, obj)
    o = o if isinstance(o, dict) else {}
    v = o.get(key, MISSING)
    if kind == "text":
        return v is MISSING or v is None
    if v is MISSING:
        return False
    if kind == "flag":
        return not isinstance(v, bool)
    return isinstance(v, bool) or not isinstance(v, int)


def file_accounting(files, entity, as_of="2025-04-01T00:00:00Z"):
    """Per used file: views_in, valid_views, duplicates_in_file, kept_views, rows_out, and null counts."""
    build = silver_posts if entity == "posts" else silver_communities
    out_rows = {}
    for r in build(files, as_of, "r"):
        out_rows[r["source_file"]] = out_rows.get(r["source_file"], 0) + 1
    result = {}
    for key, listing, host, tag, hour in chosen_files(files, entity):
        if entity == "posts":
            valid = [v for v in listing
                     if isinstance(get(v, "post"), dict) and get(v, "post")
                     and isinstance(get(v, "community"), dict) and get(v, "community")]
            keys = {as_int(get(get(v, "post"), "id"), 0) for v in valid}
            kept = valid
            fields = POST_FIELDS
        else:
            named = [v for v in listing
                     if isinstance(get(v, "community"), dict) and as_text(get(get(v, "community"), "name"))]
            keys = set()
            kept = []
            for v in named:
                n = as_text(get(get(v, "community"), "name"))
                if n not in keys:
                    keys.add(n)
                    kept.append(v)
            valid = named
            fields = COMMUNITY_FIELDS
        nulls = {f: sum(_is_null(v, *spec) for v in kept) for f, spec in fields.items()}
        result[key] = {
            "views_in": len(listing), "valid_views": len(valid), "duplicates_in_file": len(valid) - len(keys),
            "kept_views": len(kept), "rows_out": out_rows.get(key, 0),
            "nulls": {f: n for f, n in nulls.items() if n > 0}, "row_count": len(kept),
        }
    return result
