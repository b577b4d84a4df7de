"""Structured Streaming jobs that keep the lake current as files arrive.

Every job is a ``foreachBatch`` sink whose writes are idempotent partition
overwrites, so a micro-batch replayed after a failure or restart rewrites
the same partitions with the same rows: the checkpoint gives exactly-once
progress, the overwrites give exactly-once results.
"""
