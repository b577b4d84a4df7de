"""Sources and sinks: bronze objects, silver and gold lakes, the feed poller."""
