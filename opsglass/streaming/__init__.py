"""Structured Streaming jobs.

Rows can arrive more than a day late and must still be counted, so no job uses a watermark. History is
not kept in the state store either, since it could never be evicted. Instead, each micro-batch is
aggregated independently and merged into the running totals of only the affected hourly partitions.

Each job takes streaming DataFrames and a destination, and returns the started query. The checkpoint
is tied to the destination; to reprocess from scratch, use a new checkpoint and a new destination.
"""
