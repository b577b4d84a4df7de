"""The feed poller: one request per (server, feed), failures kept as rows."""

from __future__ import annotations

import json

from forumlake.sources import feed_source


def test_request_url_and_host():
    url = feed_source.request_url("https://forum.example/api/v3", "posts", "Hot", 50)
    assert url == "https://forum.example/api/v3/post/list?sort=Hot&limit=50&type_=All"
    assert feed_source.request_url("https://f.example/api/v3/", "communities", "New", 25).endswith(
        "/community/list?sort=New&limit=25&type_=All"
    )
    assert feed_source.host_of("https://forum.example/api/v3") == "forum.example"
