"""shopwave: a Spark-native real-time retail warehouse.

Raw message topics (app behaviour logs, Maxwell-style binlog changes, Debezium-style
change feeds and rule tables) become rule-driven dimension tables, cleaned fact tables
and event-time window metrics. Every job is a plain ``DataFrame -> DataFrame`` plan so
the same code serves batch backfills and Structured Streaming micro-batches.

Layout:
    functions/  column expressions (exact JSON text, money decoding, shop-time helpers,
                keyword splitting)
    sources/    readers for message topics, change envelopes, the app log, archives
    operators/  reusable skew-safe building blocks (first rows, late rows, windows,
                rule versions, dimension merges, shards)
    plans/      the warehouse jobs: logs, dimensions, facts, metrics, reports
    streaming/  Structured Streaming runners with checkpointed, idempotent sinks
"""

__all__ = ["session"]
