"""Readers and writers: declared-schema Parquet, delimited text, numbered text lines."""

from starmart.sources.delimited import read_delimited, write_delimited
from starmart.sources.sinks import read_stored, write_partitioned, write_table
from starmart.sources.tables import RawInputs, read_declared, read_inputs
from starmart.sources.text import read_text_lines

__all__ = [
    "read_delimited", "write_delimited", "read_stored", "write_partitioned", "write_table",
    "RawInputs", "read_declared", "read_inputs", "read_text_lines",
]
