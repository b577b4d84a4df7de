"""A Spark data source that polls forum servers' ranked listing feeds.

``spark.read.format("forum_feeds")`` plans one input partition per
(server, feed), so the fetches run in parallel on executors. Each partition
requests ``{base}/post/list`` or ``{base}/community/list`` with
``sort``, ``limit`` and ``type_=All`` (one page, 30 s timeout, redirects
followed) and yields one row with the raw reply. A network error or a
non-200 status is kept as a row with ``status`` naming it, so one failing
server does not fail the others; callers decide whether to land or quarantine.

The transport is injectable: ``transport=http`` (default) or
``transport=file:<root>``, which serves replies from ``<root>/<host>/<entity>/<tag>.json``
(for offline runs and tests).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from forumlake.sources import bronze_lake

SCHEMA = "host string, entity string, tag string, fetched_at timestamp, status string, payload string"
ENDPOINTS = {"posts": "post/list", "communities": "community/list"}


def request_url(base: str, entity: str, sort: str, limit: int) -> str:
    return f"{base.rstrip('/')}/{ENDPOINTS[entity]}?sort={sort}&limit={limit}&type_=All"


def host_of(base: str) -> str:
    """The server's host: the base URL without scheme and API path."""
    return base.replace("https://", "").replace("http://", "").split("/")[0]


class FeedPartition(InputPartition):
    def __init__(self, base: str, entity: str, tag: str, sort: str, limit: int):
        super().__init__((base, entity, tag, sort, limit))
        self.base, self.entity, self.tag, self.sort, self.limit = base, entity, tag, sort, limit


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.servers = [s for s in options.get("servers", "").split(",") if s]
        self.feeds = json.loads(options.get("feeds", "[]"))
        self.transport = options.get("transport", "http")
        self.timeout = float(options.get("timeout", "30"))
        self.fetched_at = options.get("fetched_at")

    def partitions(self):
        return [
            FeedPartition(base, f["entity"], f["tag"], f["sort_name"], int(f["page_limit"]))
            for base in self.servers
            for f in self.feeds
        ]

    def _fetch(self, p: FeedPartition) -> tuple[str, str | None]:
        if self.transport.startswith("file:"):
            path = os.path.join(self.transport[5:], host_of(p.base), p.entity, f"{p.tag}.json")
            try:
                with open(path, encoding="utf-8") as fh:
                    return "ok", fh.read()
            except OSError as err:
                return f"error: {err.__class__.__name__}", None
        url = request_url(p.base, p.entity, p.sort, p.limit)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                if resp.status != 200:
                    return f"error: status {resp.status}", None
                return "ok", resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return f"error: status {err.code}", None
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return f"error: {err.__class__.__name__}", None

    def read(self, partition: FeedPartition):
        status, payload = self._fetch(partition)
        when = (
            dt.datetime.fromisoformat(self.fetched_at.replace("Z", "+00:00"))
            if self.fetched_at else dt.datetime.now(dt.timezone.utc)
        )
        yield (host_of(partition.base), partition.entity, partition.tag, when, status, payload)


class FeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "forum_feeds"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def poll_feeds(spark: SparkSession, servers: list[str], feed_config: DataFrame, transport: str = "http",
               fetched_at: str | None = None) -> DataFrame:
    """Poll every configured feed on every server; one row per (server, feed)."""
    spark.dataSource.register(FeedSource)
    # The feed table is configuration (one row per feed), passed as an option.
    feeds = [r.asDict() for r in feed_config.select("entity", "tag", "sort_name", "page_limit").collect()]
    reader = spark.read.format("forum_feeds").option("servers", ",".join(servers)).option(
        "feeds", json.dumps(feeds)
    ).option("transport", transport)
    if fetched_at:
        reader = reader.option("fetched_at", fetched_at)
    return reader.load()


def replies_as_snapshots(replies: DataFrame, file_name: str = "data.json") -> DataFrame:
    """Successful replies as snapshot files keyed by server, feed and fetch hour."""
    ok = replies.where(F.col("status") == "ok")
    t = F.col("fetched_at")
    key = F.concat(
        F.col("host"), F.lit("/"), F.col("entity"), F.lit("/"), F.col("tag"),
        F.lit("/year="), F.date_format(t, "yyyy"), F.lit("/month="), F.date_format(t, "MM"),
        F.lit("/day="), F.date_format(t, "dd"), F.lit("/hour="), F.date_format(t, "HH"), F.lit("/" + file_name),
    )
    return ok.select(key.alias("file_key"), t.alias("written_at"), "payload")


class FailedPollError(RuntimeError):
    """Raised when a server did not give a feed; names every such poll."""


def require_every_reply(replies: DataFrame) -> None:
    """Stop a run unless every poll brought JSON."""
    status = F.when(F.col("status") != "ok", F.col("status")).when(
        F.try_parse_json("payload").isNull(), F.lit("error: reply is not JSON")
    )
    poll = F.concat_ws("/", "host", "entity", "tag")
    failed = replies.select(poll.alias("poll"), status.alias("why")).where("why is not null").orderBy("poll").collect()
    if failed:
        raise FailedPollError("; ".join(f"{row.poll} ({row.why})" for row in failed))


def ingest(spark: SparkSession, servers: list[str], feed_config: DataFrame, bronze_root: str,
           transport: str = "http", fetched_at: str | None = None, stop_on_failure: bool = False) -> DataFrame:
    """Poll all feeds and land the replies in the bronze lake; return the replies with status.

    With ``stop_on_failure`` all replies are judged before any is landed, and
    one failed poll raises :class:`FailedPollError`.
    """
    replies = poll_feeds(spark, servers, feed_config, transport, fetched_at)
    if stop_on_failure:
        # A lost executor must not poll again: a second reply could differ from the one judged.
        replies = replies.checkpoint()
        require_every_reply(replies)
    else:
        replies = replies.persist()
    bronze_lake.land_snapshots(replies_as_snapshots(replies), bronze_root)
    return replies
