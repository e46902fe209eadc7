"""sparktally: batch and streaming analytics over text lines, employee records and movie ratings.

Every job is a composition of DataFrame operations, so Catalyst plans it and the
executors do the work; nothing is collected to the driver except bounded
metadata (commit logs, partition offsets, quantile boundaries).

Subpackages:
    functions   column expressions (tokens, parsing, formatting, time buckets)
    sources     table and text-file readers, sinks, versioned tables
    operators   reusable relational operators (joins, ranking, sketches, models)
    plans       the batch jobs, one function per query
    streaming   Structured Streaming jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
