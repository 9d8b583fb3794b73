"""Inputs: text folders as tables of lines, headed folders, and JDBC tables."""

from tessera.sources.headed import (
    EmptyInputError,
    Header,
    find_header,
    find_header_in_folder,
    headed_records,
    without_header,
)
from tessera.sources.jdbc import JdbcConnection, read_jdbc_table
from tessera.sources.lines import read_line_values, read_line_values_stream, read_lines, read_lines_stream

__all__ = [
    "EmptyInputError",
    "Header",
    "JdbcConnection",
    "find_header",
    "find_header_in_folder",
    "headed_records",
    "read_jdbc_table",
    "read_line_values",
    "read_line_values_stream",
    "read_lines",
    "read_lines_stream",
    "without_header",
]
