"""Tokens, words and tab-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Every
# other character (no-break space, vertical tab, ideographic space, punctuation)
# belongs to a token.
SEPARATORS = "[ \\t\\n\\r\\f]+"
# A word is special when it holds anything but ASCII lower-case letters and digits.
SPECIAL = "[^a-z0-9]"


def tokens(line: Column | str) -> Column:
    """Array of the line's tokens in order; NULL, empty and blank lines give []."""
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(F.coalesce(col, F.lit("")), SEPARATORS)
    return F.filter(parts, lambda t: t != "")


def words(line: Column | str) -> Column:
    """Array of lower-cased tokens (Unicode full lower-case mapping, no other normalisation)."""
    return F.transform(tokens(line), lambda t: F.lower(t))


def is_special(word: Column | str) -> Column:
    col = F.col(word) if isinstance(word, str) else word
    return col.rlike(SPECIAL)


def count_special(words_array: Column) -> Column:
    """Number of special words in an array of words, evaluated per row without exploding."""
    return F.size(F.filter(words_array, lambda w: w.rlike(SPECIAL)))


def split_first_tab(line: Column | str) -> tuple[Column, Column]:
    """(key, value) split at the first tab; no tab gives the whole line and ''."""
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(col, "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


# A count field: optional sign and ASCII digits, surrounded by optional spaces.
COUNT_PATTERN = "^ *[+-]?[0-9]+ *\\z"


def tally_problem(line: Column | str) -> Column:
    """Why a ``word<TAB>count`` line is invalid, or NULL when it is valid."""
    col = F.col(line) if isinstance(line, str) else line
    _, value = split_first_tab(col)
    return (
        F.when(col == "", F.lit("empty_line"))
        .when(~col.contains("\t"), F.lit("no_tab"))
        .when(value.contains("\t"), F.lit("extra_field"))
        .when(F.trim(value, F.lit(" ")) == "", F.lit("empty_count"))
        .when(~value.rlike(COUNT_PATTERN), F.lit("not_a_number"))
        .when(parse_count(value).isNull(), F.lit("out_of_range"))
    )


def parse_count(value: Column) -> Column:
    """Signed 64-bit value of a count field, NULL if it is not one."""
    trimmed = F.trim(value, F.lit(" "))
    return F.when(trimmed.rlike("^[+-]?[0-9]+\\z"), trimmed.try_cast("bigint"))
