"""Sources and sinks: raw frames, feed topics, indexes and date-partitioned feed tables.

Formats and options are parameters, so the same code runs against a message
queue and a search index on a cluster, or against Parquet folders offline.
"""
