"""Structured Streaming versions of the incremental reports.

Every job takes a streaming DataFrame, a checkpoint folder and a trigger, so it can
be stopped and restarted from its saved progress. Sinks that Spark cannot make
exactly-once by itself (``foreachBatch`` outputs) are written per micro-batch id, so a
replayed batch overwrites its own earlier attempt instead of adding to it.
"""
