"""Structured Streaming jobs: incremental ingest, archive upsert and crawl/feed monitors.

Each stream reads files with a declared schema, keeps its progress in a checkpoint folder
and writes through ``foreachBatch`` into a location keyed by the micro-batch id, so a
replayed micro-batch rewrites exactly what it wrote before.
"""
