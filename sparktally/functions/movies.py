"""Movie catalogue lines: CSV fields, genres and release years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: either quoted (runs to the next lone quote, "" stands for a
# quote) or plain (no comma, not starting with a quote). Possessive quantifiers
# keep the matcher linear on very long titles.
_QUOTED = '"(?:[^"]++|"")*+"'
_PLAIN = '(?:[^",][^,]*+)?+'
_FIELD = f"({_QUOTED}|{_PLAIN})"
THREE_FIELDS = f"^{_FIELD},{_FIELD},{_FIELD}\\z"
ID_PATTERN = "^[0-9]{1,18}\\z"
# Release year: a title ending in " (YYYY)".
YEAR_PATTERN = " \\(([0-9]{4})\\)\\z"


def strip_cr(line: Column | str) -> Column:
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, "\r\\z", "")


def unquote(field: Column) -> Column:
    """Value of a raw CSV field: quotes removed and "" turned into " for quoted fields."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_field(line: Column, index: int) -> Column:
    """Raw text of field ``index`` (1-based) of a line with exactly three fields."""
    return F.regexp_extract(line, THREE_FIELDS, index)


def release_year(title: Column | str) -> Column:
    col = F.col(title) if isinstance(title, str) else title
    return F.when(col.rlike(YEAR_PATTERN), F.regexp_extract(col, YEAR_PATTERN, 1).cast("int"))


def genre_list(genres: Column | str) -> Column:
    """Distinct non-empty pieces of a ``|``-separated genres field, as written."""
    col = F.col(genres) if isinstance(genres, str) else genres
    return F.array_distinct(F.filter(F.split(F.coalesce(col, F.lit("")), "\\|"), lambda g: g != ""))
