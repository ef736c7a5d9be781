"""Structured Streaming versions of the incremental reports.

Sources are folders where Parquet files of a table land (optionally narrowed with a file
name glob). Progress lives in a checkpoint folder, so a stopped query restarts where it
left off without losing or repeating input. Aggregates keep their state in Spark's
state store and publish changed keys each micro-batch to an output table.
"""
