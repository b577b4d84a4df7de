"""forumlake: a Spark-native lake for ranked forum listing feeds.

Raw listing replies land in a bronze layer, are flattened, enriched and
quality-gated into partitioned silver tables, and merged per day into gold
tables holding one row per post or community with the feeds it appeared in.
Everything is expressed as DataFrame transformations so one plan serves an
hour of data or a multi-year backfill.
"""

__version__ = "0.1.0"
