"""Normalization of missing-value placeholders to null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradyield.functions.text import WHITESPACE

# Values treated as null in all CSV files. They are matched exactly, without trimming.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Additional null placeholders in job records, matched ignoring case and surrounding whitespace.
NULL_WORDS = ("nan", "none", "null", "na", "n/a", "nan.0")

_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in CSV_NULL_TOKENS)
_NULL_WORD_PATTERN = (
    rf"(?i)\A{WHITESPACE}*+(?:{'|'.join(map(re.escape, NULL_WORDS))}){WHITESPACE}*+\z"
)


def nullify_csv_tokens(column: str) -> Column:
    """Replace ``CSV_NULL_TOKENS`` in a string column with null."""
    return F.expr(
        f"CASE WHEN `{column}` NOT IN ({_NULL_TOKENS_SQL}) THEN `{column}` END"
    )


def nullify_null_words(column: str) -> Column:
    """Replace ``CSV_NULL_TOKENS`` and ``NULL_WORDS`` with null, leaving other values unchanged."""
    return F.when(
        ~F.rlike(column, F.lit(_NULL_WORD_PATTERN)), nullify_csv_tokens(column)
    )
