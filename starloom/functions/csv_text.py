"""Split raw CSV text into records and fields without assuming a fixed number of either.

All quantifiers are possessive, so matching runs in linear time and constant stack space regardless
of field length. Text that contains no quotes uses a plain split instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE = r"(?:[^\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def records(body: Column, quoting: bool = True) -> Column:
    """Split CSV text into non-empty records. With ``quoting``, quoted line breaks do not end a record."""
    all_records = F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    if quoting:
        all_records = F.when(
            body.contains('"'), F.regexp_extract_all(body, F.lit(_RECORD))
        ).otherwise(all_records)
    return F.array_remove(all_records, "")


def first_record(body: Column, quoting: bool = True) -> Column:
    """Return the first non-empty record without parsing the rest, or null if there is none."""
    record_pattern = _RECORD if quoting else rf"({_LINE})"
    return F.nullif(
        F.regexp_extract(body, rf"\A(?:\r?\n)*+{record_pattern}", 1), F.lit("")
    )


def fields(record: Column, quoting: bool = True) -> Column:
    """Split a record into fields. With ``quoting``, strip enclosing quotes and unescape doubled quotes."""
    plain_fields = F.split(record, ",")
    if not quoting:
        return plain_fields
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(plain_fields)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
