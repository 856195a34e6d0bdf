"""Column expressions for cleaning and parsing manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_CHARACTER = r"[\x00-\x1F\x7F-\x9F]"
# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches an alphanumeric run with an optional trailing delimiter, or a single delimiter.
_WORD = r"[\p{L}\p{Nd}]+[^\p{L}\p{Nd}]?|[^\p{L}\p{Nd}]"
_WHOLE_NUMBER = r"\A *([+-]?[0-9]{1,9})(?:\.0*)? *\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tidy(text: Column) -> Column:
    """Trim spaces, then remove control characters, preserving accents and non-breaking spaces."""
    return F.regexp_replace(F.trim(text), CONTROL_CHARACTER, "")


def proper_case(text: Column) -> Column:
    """Convert text to title case: ``d'ÁGUA-sul`` becomes ``D'Água-Sul``.

    Any non-alphanumeric character is a word boundary; Spark's ``initcap`` only splits on spaces.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return F.array_join(F.transform(words, _capitalize), "")


def _capitalize(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))


def is_blank(value: Column) -> Column:
    """Return whether a value of any type is null or an empty string."""
    return value.isNull() | (value.cast("string") == "")


def fill_blank(text: Column, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.when(text != "", text).otherwise(default)


def whole_number(text: Column) -> Column:
    """Parse text like ``20``, `` -1 `` or ``20.0`` as an int; ``20.5`` or ``20 un`` yields null."""
    return F.regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("int")


def parse_array_literal(text: Column) -> Column:
    """Parse a literal like ``{a, "b", a}``, keeping duplicates; null yields an empty array."""
    body = F.regexp_replace(
        strip(F.coalesce(text, F.lit(""))), r"(?s)\A\{(.*)\}\z", "$1"
    )
    entries = F.filter(
        F.transform(F.split(body, ","), strip), lambda entry: entry != ""
    )
    return F.transform(entries, lambda entry: F.btrim(entry, F.lit('"')))
