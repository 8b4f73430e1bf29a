"""Strict CSV line parsing. `from_csv` pads, truncates and repairs lines, which hides malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or plain text that doesn't start with a quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    Most lines contain no quotes and take the fast path of splitting on commas.
    """
    terminated_line = F.concat(line, F.lit(","))
    has_valid_quoting = terminated_line.rlike(rf"\A(?:{FIELD_PATTERN},)*+\z")
    quoted_fields = F.regexp_extract_all(terminated_line, F.lit(f"({FIELD_PATTERN}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field from `split_fields`. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
