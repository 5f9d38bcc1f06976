"""Structured Streaming versions of the cleaners and checks.

Raw rows arrive as files in a landing folder. Stateless cleaners append to a
Parquet file sink (exactly once through the sink's commit log). Stateful jobs
keep one streaming aggregation per key in the state store and upsert the keys
a micro-batch changed into a keyed table with the idempotent merges of
`ordersmith.plans.incremental`, so a replayed micro-batch after a restart
changes nothing.
"""
