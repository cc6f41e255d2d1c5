"""Extract categories and numbers from free text. Input is not trimmed, case-folded or normalised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from foldwise.functions.values import recode

MatchMode = Literal["word", "substring"]

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def fill_blank(text: Column, value: str | None) -> Column:
    """Replace null or empty strings with ``value``. Whitespace-only strings are not considered empty."""
    return when(text != "", text).otherwise(value)


def first_char(text: Column) -> Column:
    """Return the first character. Empty strings and nulls are preserved."""
    return substring(text, 1, 1)


def first_token(text: Column, separator: str) -> Column:
    """Return the text before the first match of the regex ``separator``, or the whole text if there is no match."""
    return get(split(text, separator, 2), 0)


def first_match(
    text: Column, patterns: Sequence[str], mode: MatchMode = "word"
) -> Column:
    """Return the first of ``patterns`` that occurs in the text, or null if none does.

    In ``word`` mode, a pattern must match a whole word (a maximal run of Unicode letters).
    """
    if mode == "word":
        matches = (when(_contains_word(text, pattern), pattern) for pattern in patterns)
        return coalesce(*matches, lit(None).cast("string"))
    if mode == "substring":
        return coalesce(
            *(when(contains(text, lit(pattern)), pattern) for pattern in patterns)
        )
    raise ValueError(f"Unknown matching mode {mode!r}; choose 'word' or 'substring'.")


def _contains_word(text: Column, word: str) -> Column:
    """Check for a whole-word match, using a substring prefilter so that most rows skip the regex."""
    if not word.isalpha():
        return lit(False)
    return text.contains(word) & text.rlike(rf"(?:\A|\P{{L}}){word}(?!\p{{L}})")


def apply_rules(
    text: Column, rules: Mapping[str, str], mode: MatchMode = "word"
) -> Column:
    """Replace the text with the value of the first matching rule, leaving unmatched text unchanged."""
    return recode(first_match(text, list(rules), mode), rules, otherwise=text)


def is_plain_number(text: Column, data_type: str) -> Column:
    """Check that the text is ASCII digits with an optional minus sign and, for doubles, an optional fractional part."""
    return text.rlike(_DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN)


def parse_plain_number(text: Column, data_type: str) -> Column:
    """Cast a plain number to ``data_type``, returning null for malformed or out-of-range input."""
    value = text.try_cast(data_type)
    is_valid = is_plain_number(text, data_type)
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, stopping at the first field with malformed quoting.

    The line is well formed if and only if joining the fields with commas reproduces it.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
