"""Parse CSV text stored in a column and cast its fields.

Spark's `from_csv` parses one record against a fixed schema. Each uploaded file has its own header
and many records, so files are tokenised with regular expressions instead. The quantifiers are
possessive, so matching takes linear time and constant stack space on text of any length.

These are the only CSV parsing rules in the library. A quote starts a quoted field only if it is
the field's first character, and a doubled quote inside is an escaped quote. Outside a quoted
field, any other quote is literal, and LF, CR or CRLF terminates the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column
from tillmine.functions.dates import parse_day_month_year

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")
BYTE_ORDER_MARK = "\ufeff"

INTEGER = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?![\r\n]|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\r\n]*+'
# Matches text that ends inside a quoted field.
UNCLOSED_QUOTE_PATTERN = rf'^(?:{_CLOSED_FIELD_PATTERN}[,\r\n])*+"(?:[^"]++|"")*+\z'
# Matches the first record and its line break, provided all its quotes are closed.
CLOSED_RECORD_PATTERN = rf"^{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+[\r\n]"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the leading byte-order mark, if present."""
    content = as_column(text)
    return F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def first_record(text: ColumnOrName) -> Column:
    """Return a file's first record (its header), or an empty string if there is none."""
    return F.coalesce(
        F.regexp_extract(strip_byte_order_mark(text), _RECORD_PATTERN, 0), F.lit("")
    )


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Check whether a file ends inside a quoted field, which makes all its records unreliable."""
    content = strip_byte_order_mark(text)
    return F.coalesce(
        content.contains('"') & content.rlike(UNCLOSED_QUOTE_PATTERN), F.lit(False)
    )


def split_records(text: ColumnOrName, starts_file: bool = True) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    content = strip_byte_order_mark(text) if starts_file else text
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    text = as_column(record)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    unquoted = F.transform(quoted_fields, _unquote)
    return F.when(text.contains('"'), unquoted).otherwise(F.split(text, ",", -1))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field's leading quoted section, keeping any text that follows it."""
    end = F.length(F.regexp_extract(field, f"^{_QUOTED_PATTERN}", 0))
    inner = F.replace(F.substr(field, F.lit(2), end - 2), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(inner, F.substr(field, end + 1))
    ).otherwise(field)


def present(field: ColumnOrName) -> Column:
    """Return the field, or null if it is one of the `NULL_MARKERS`."""
    text = as_column(field)
    return F.when(~text.isin(*NULL_MARKERS), text)


def typed(field: ColumnOrName, data_type: str) -> Column:
    """Cast the field to string, int, bigint, double or date, returning null if it is malformed."""
    text = as_column(field)
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_day_month_year(text)
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER
    return F.when(text.rlike(pattern), text.try_cast(data_type))
