"""Whitespace and HTML cleanup, tokenization and employer name normalization."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Spark's trim() only removes spaces.
WHITESPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

_OUTER_WHITESPACE = (
    rf"\A{WHITESPACE}++|{WHITESPACE}(?<!{WHITESPACE}{WHITESPACE}){WHITESPACE}*+\z"
)

# Matches any whitespace run other than a single plain space, so normalized text has no matches.
_IRREGULAR_WHITESPACE = rf"{WHITESPACE}(?:{WHITESPACE}++|(?<! ))"

# Matches a tag, or an unclosed trailing tag that is captured so the replacement preserves it.
# Consuming the unclosed tag keeps matching linear-time on input such as "<<<<...".
_HTML_TAG_OR_UNCLOSED = r"<[^>]++>|(<[^>]*+\z)"

# Legal entity suffixes removed from employer names.
LEGAL_SUFFIXES = ("inc", "llc", "corp", "ltd", "co")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def decode_entities(text: Column) -> Column:
    """Decode HTML5 character entities once.

    Spark has no decoder for the full HTML5 set, so this step uses a Python UDF. Only values that
    contain an ampersand are passed to it. The UDF is a closure so that workers do not need to
    import this package.
    """

    def unescape(value: str) -> str:
        try:
            return html.unescape(value)
        except ValueError:
            # int() rejects thousands of digits. Truncate to eight, which still exceeds the Unicode
            # range.
            return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", value))

    @F.arrow_udf("string")
    def unescape_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [value and unescape(value) for value in values.to_pylist()], values.type
        )

    return F.coalesce(unescape_batch(F.when(text.contains("&"), text)), text)


def plain_text(markup: Column) -> Column:
    """Decode entities, strip HTML tags, and collapse and trim whitespace. Null becomes ''."""
    without_tags = F.regexp_replace(
        decode_entities(markup), _HTML_TAG_OR_UNCLOSED, "$1"
    )
    return F.coalesce(
        F.trim(F.regexp_replace(without_tags, _IRREGULAR_WHITESPACE, " ")), F.lit("")
    )


def words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the text."""
    return _extract_distinct_matches(text, r"[\p{L}\p{N}]+")


def terms(text: Column | str) -> Column:
    """Return the distinct lowercase tokens of three or more letters in the text."""
    return _extract_distinct_matches(text, r"\p{L}{3,}")


def employer_key(name: Column | str) -> Column:
    """Lowercase a company name and remove punctuation and a legal suffix; '' if nothing remains."""
    normalized = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(normalized, rf" (?:{'|'.join(LEGAL_SUFFIXES)})\z", "")


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(pattern), 0))
