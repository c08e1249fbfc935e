"""Parsing of CSV text stored in a column, where Spark's file reader cannot be used.

Fields are comma-delimited and records end in LF or CRLF. A double-quoted field may contain commas,
line breaks and doubled quotes; backslashes are literal. The patterns never backtrack, so they run
in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from breachlens.functions.text import empty_to_null

_CELL = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n))*+'
# A record cannot start at a byte order mark, on an empty line or at the end of the text.
_RECORD = rf"(?!\A\ufeff|\r?\n|\z){_CELL}(?:,{_CELL})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an ordered array of raw records, including the header."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_csv_record(text: Column) -> Column:
    """Return the first raw CSV record, or null if there is none."""
    return empty_to_null(regexp_extract(text, _RECORD, 0))


def csv_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
