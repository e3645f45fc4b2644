"""Structured Streaming jobs that keep tables current as rows arrive.

Sources are folders of Parquet files; every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.  Sinks are
exactly-once and never delete anything: appended rows go through Spark's
Parquet file sink (its commit log makes a replayed micro-batch land once),
and keyed results are merged into versioned keyed tables
(``recoflow.sources.keyed``) by rules that give the same table when a batch
is applied twice (replace by key, or keep the later version).
"""
