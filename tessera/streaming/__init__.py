"""Continuous jobs on Structured Streaming.

Sources are folders of arriving files read with ``readStream``. Results go to
partitioned Parquet tables through ``foreachBatch``: each micro-batch rewrites
only the partitions it touches, with values that are absolute (not deltas),
so replaying a micro-batch after a restart changes nothing.
"""
