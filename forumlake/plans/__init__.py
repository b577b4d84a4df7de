"""Jobs and queries: silver and gold builds, backfills, reports and analyses."""
