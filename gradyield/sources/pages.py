"""Extract records from landed pages of paginated API responses.

A fetcher stores each page's status and body. This module selects the usable pages and explodes
their records. Selection needs only page numbers and record counts, so bodies are shuffled once, by
page, and a very long page sequence does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.operators.joins import attach

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_PLACEHOLDER_SCHEMA = "unread string"

# Match a numeric value in a JSON object. Quotes inside strings follow a backslash, never a letter.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"
_MEMBER_NUMBER_PATTERN = rf'"(?<=\w")\s*+:\s*+({_NUMBER_PATTERN})(?=\s*+[,}}])'


@dataclass(frozen=True)
class PaginationConfig:
    """Parsing options for a paginated API. The first empty page terminates its ``sequence``.

    Pages that do not satisfy the SQL predicate ``answered`` are skipped. With ``objects_only``,
    bodies that are not valid JSON objects are skipped too; otherwise a top-level array is read as
    the records and a malformed body counts as an empty page. With ``numbers_as_written``, numbers
    read into string fields keep their original formatting (Spark would normalize 1.50 to 1.5).
    """

    sequence: str
    answered: str
    record_schema: str
    objects_only: bool
    numbers_as_written: bool = False


def classify_pages(
    pages: DataFrame, config: PaginationConfig, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct page with its ``records`` count and ``outcome``.

    The outcome is 'failed' (skipped), 'empty', 'cut_off' (after an empty page) or 'used'.
    """
    record_counts = (
        _add_record_count(pages, config)
        .groupBy(config.sequence, "page", *passthrough_cols)
        .agg(F.max("records").alias("records"))
    )
    first_empty_pages = (
        record_counts.filter("records = 0")
        .groupBy(config.sequence)
        .agg(F.min("page").alias("end"))
    )
    outcome = F.expr("""CASE WHEN records IS NULL THEN 'failed'
                WHEN records = 0 THEN 'empty'
                WHEN page > end THEN 'cut_off'
                ELSE 'used' END""")
    with_end_page = attach(record_counts, first_empty_pages, [config.sequence], "left")
    return with_end_page.withColumn("outcome", outcome).drop("end")


def extract_page_records(pages: DataFrame, config: PaginationConfig) -> DataFrame:
    """Explode used pages into one row per ``record``, with page columns and 0-based ``position``."""
    page_key = [config.sequence, "page"]
    # Apply the join's implied null filter up front so that both uses of the record counts have the
    # same plan and are computed only once.
    pages = pages.filter(F.isnotnull(config.sequence) & F.isnotnull("page"))
    used_pages = (
        classify_pages(pages, config).filter("outcome = 'used'").select(*page_key)
    )
    document = _wrap_json_array(F.col("body"))
    if config.numbers_as_written:
        document = F.regexp_replace(document, _MEMBER_NUMBER_PATTERN, '":"$1"')
    records = _parse_records(document, config.record_schema)
    return (
        pages.dropDuplicates(page_key)
        .join(used_pages, page_key, "left_semi")
        .select("*", F.posexplode(records).alias("position", "record"))
        .drop("status", "body")
    )


def _add_record_count(pages: DataFrame, config: PaginationConfig) -> DataFrame:
    """Add the ``records`` count column, which is null for skipped pages.

    Well-formed pages need only one shallow parse that discards field values. The body is reparsed
    only if that fails, to distinguish malformed JSON from valid JSON with an unexpected schema.
    """
    body = F.col("body")
    is_object = body.rlike(r"\A\s*\{")
    # from_json() stops after the first value. To verify that the body is exactly one value, wrap it
    # in an array with a hash sentinel it cannot forge and check that the sentinel comes second.
    sentinel = F.xxhash64(body)
    sentinel_json = F.format_string('{"seal":%d}', sentinel)
    wrapped_body = F.concat(
        F.lit('{"pair":['), body, F.lit(","), sentinel_json, F.lit("]}")
    )
    element_type = (
        f"struct<results: array<struct<{_PLACEHOLDER_SCHEMA}>>, seal: bigint>"
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
    shallow_parse = F.from_json(
        wrapped_body, f"pair array<{element_type}>, flaw string", options
    )
    is_well_formed = F.isnull("skim.flaw") & (F.get("skim.pair", 1)["seal"] == sentinel)
    second_element = F.get(
        F.from_json(wrapped_body, "pair array<string>", _STRICT_JSON_OPTIONS)["pair"], 1
    )
    record_count = (
        F.when(is_well_formed, _array_size_or_zero(F.get("skim.pair", 0)["results"]))
        .when(
            second_element == sentinel_json,
            _array_size_or_zero(
                _parse_records(_wrap_json_array(body), _PLACEHOLDER_SCHEMA)
            ),
        )
        .otherwise(None if config.objects_only else 0)
    )
    is_eligible = F.expr(config.answered)
    if config.objects_only:
        is_eligible &= is_object
    return pages.withColumn("skim", shallow_parse).withColumn(
        "records", F.when(is_eligible, record_count)
    )


def _wrap_json_array(body: Column) -> Column:
    is_array = body.rlike(r"\A\s*\[")
    return F.concat_ws("", F.when(is_array, '{"results":'), body, F.when(is_array, "}"))


def _parse_records(document: Column, schema: str) -> Column:
    def parse_results(element_type: str) -> Column:
        return F.from_json(
            document, f"results array<{element_type}>", _STRICT_JSON_OPTIONS
        )["results"]

    # A single non-object element makes the typed array null. Only then parse each one separately.
    fallback = F.transform(
        parse_results("string"), lambda text: F.from_json(text, schema)
    )
    return F.coalesce(parse_results(f"struct<{schema}>"), fallback)


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0))
