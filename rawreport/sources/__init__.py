"""Sources and sinks: Parquet tables, plain text, catalog tables, JDBC, workbooks."""

from rawreport.operators.staging import stage
from rawreport.sources.tables import (
    append,
    check_widths,
    create_if_missing,
    fresh_database,
    local_path,
    read_line_folders,
    read_lines,
    read_table,
    replace,
    replace_days,
    save_if_missing,
    scratch_root,
    write_partitioned,
)

__all__ = [
    "append",
    "check_widths",
    "create_if_missing",
    "fresh_database",
    "local_path",
    "read_line_folders",
    "read_lines",
    "read_table",
    "replace",
    "replace_days",
    "save_if_missing",
    "scratch_root",
    "stage",
    "write_partitioned",
]
