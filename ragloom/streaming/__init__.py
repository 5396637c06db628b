"""Structured Streaming jobs over arriving files.

State (deduplication keys, per-key aggregates) lives in Spark's checkpointed
state store, and results go to a change-log table: each micro-batch writes
the rows it changed into the partition of its own batch id, replacing that
partition if the batch is replayed after a failure. The current table is
the newest row per key across partitions, so restarts neither lose nor
double anything.
"""
