"""Spark jobs that turn raw web-log lines and laboratory result sheets into reports.

Subpackages:

* ``functions``  -- Column expressions (field splitting, timestamp and number parsing).
* ``operators``  -- reusable DataFrame transformations (top-per-group, size-checked
  broadcast, gates, multiset comparisons).
* ``sources``    -- table, text, JDBC and workbook sources and sinks.
* ``plans``      -- the web-log and laboratory reports, as DataFrame -> DataFrame steps,
  plus runners that read a folder of Parquet tables.
* ``streaming``  -- Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
