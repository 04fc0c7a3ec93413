"""Text normalisation and CSV splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches unquoted and quoted segments up to the next comma. Possessive quantifiers avoid backtracking on long fields.
_CSV_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def name_key(name: Column) -> Column:
    """Normalise a name by lowercasing, trimming and collapsing repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def non_empty_lines(content: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line ends inside a quoted field."""
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields, or return null if a quote is unclosed.

    ``from_csv`` requires a fixed field count and silently repairs unclosed quotes, so it cannot validate a file.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(~has_unclosed_quote(line), F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )
