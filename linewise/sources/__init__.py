"""Reading line tables and text directories; writing text results."""

from linewise.sources.lines import (
    LINE_TABLE_COLUMNS,
    read_directory,
    read_line_table,
    read_lines,
    replace_output,
    tsv_lines,
    write_lines,
    write_tsv,
)

__all__ = [
    "LINE_TABLE_COLUMNS",
    "read_directory",
    "read_line_table",
    "read_lines",
    "replace_output",
    "tsv_lines",
    "write_lines",
    "write_tsv",
]
