"""Job postings feed: extract raw records from search pages, then clean and validate them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.functions.dates import written_date
from gradyield.functions.nulls import nullify_null_words
from gradyield.functions.numbers import finite_or_null, parse_float
from gradyield.functions.places import extract_location_part
from gradyield.functions.text import plain_text, strip
from gradyield.operators.checks import get_row_violations
from gradyield.operators.dedup import deduplicate_keep_first
from gradyield.schemas import JOB_LISTINGS
from gradyield.sources.pages import PaginationConfig, extract_page_records

EXTRACTION_KEY = ("load_date", "extracted_at")
PAGE_ORDER = ("category_pos", "search_id", "page", "position")
HTML_COLUMNS = ("job_title", "company", "description")
COORDINATE_COLUMNS = ("latitude", "longitude")

# Matches Java literals such as '30d' and '0x1p3', which a cast would accept as numbers.
_JAVA_ONLY_NUMBER_PATTERN = r"(?i)[\d.][df]|x"

# Leaf fields are read as strings so that one malformed value cannot null out the whole record. The
# category may be an object or a string, so it is read as a variant.
_RECORD_SCHEMA = """
    id string, title string, description string, created string, category variant,
    company struct<display_name: string>, location struct<display_name: string>,
    salary_min string, salary_max string, contract_type string, contract_time string,
    latitude string, longitude string, redirect_url string
"""


@dataclass(frozen=True)
class JobRules:
    """Configuration of a feed variant: pagination, category SQL expression and required fields."""

    paging: PaginationConfig
    category: str
    required: tuple[str, ...]


STANDARD_RULES = JobRules(
    PaginationConfig(
        sequence="search_id",
        answered="status < 400",
        record_schema=_RECORD_SCHEMA,
        objects_only=False,
        numbers_as_written=True,
    ),
    category="""coalesce(
        nullif(IF(startswith(to_json(record.category), '{'),
                  try_variant_get(record.category, '$.tag', 'string'),
                  string(record.category)), ''),
        category)""",
    required=("job_id", "job_title"),
)
STRICT_RULES = JobRules(
    replace(STANDARD_RULES.paging, objects_only=True),
    category="coalesce(try_variant_get(record.category, '$.label', 'string'), '')",
    required=("job_id", "job_title", "company", "location", "category"),
)


def extract(pages: DataFrame, rules: JobRules = STANDARD_RULES) -> DataFrame:
    """Flatten pages to raw records. Missing text is ''; missing salaries and coordinates are null."""
    return extract_page_records(pages, rules.paging).selectExpr(
        "search_id",
        "page",
        "position",
        "load_date",
        "fetched_at AS extracted_at",
        "category_pos",
        "coalesce(record.id, '') AS job_id",
        "coalesce(record.title, '') AS job_title",
        "coalesce(record.company.display_name, '') AS company",
        "record.salary_min",
        "record.salary_max",
        "coalesce(record.description, '') AS description",
        "coalesce(record.created, '') AS posting_date",
        "coalesce(record.location.display_name, '') AS location",
        f"{rules.category} AS category",
        "coalesce(record.contract_type, '') AS contract_type",
        "coalesce(record.contract_time, '') AS contract_time",
        *(
            f"{_parse_double_sql(f'record.{name}')} AS {name}"
            for name in COORDINATE_COLUMNS
        ),
        "coalesce(record.redirect_url, '') AS redirect_url",
    )


def _parse_double_sql(column: str) -> str:
    return f"IF({column} RLIKE r'{_JAVA_ONLY_NUMBER_PATTERN}', NULL, try_cast({column} AS double))"


def is_complete(rules: JobRules = STANDARD_RULES) -> Column:
    """Check that a raw record's required fields are non-empty. Whitespace or markup alone passes."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in rules.required)
    )


def clean_text(records: DataFrame) -> DataFrame:
    """Convert title, company and description from HTML to plain text."""
    return records.withColumns({name: plain_text(F.col(name)) for name in HTML_COLUMNS})


def parse_posting_date(records: DataFrame) -> DataFrame:
    """Parse the publication timestamp to a date without time zone conversion."""
    return records.withColumn("posting_date", written_date(F.col("posting_date")))


def normalize_salaries(records: DataFrame) -> DataFrame:
    """Parse the salary bounds; if they form a range, order them and compute ``salary_avg``.

    Job boards send 0 for "not stated", so a range requires two non-zero bounds.
    """
    is_range = "salary_min != 0 AND salary_max != 0"
    salary_columns = ("salary_min", "salary_max")
    stripped = records.withColumns({name: strip(name) for name in salary_columns})
    return stripped.withColumns(
        {name: parse_float(F.col(name)) for name in salary_columns}
    ).withColumns(
        {
            "salary_min": F.expr(
                f"IF({is_range}, least(salary_min, salary_max), salary_min)"
            ),
            "salary_max": F.expr(
                f"IF({is_range}, greatest(salary_min, salary_max), salary_max)"
            ),
            "salary_avg": F.expr(
                f"IF({is_range}, salary_min / 2 + salary_max / 2, NULL)"
            ),
        }
    )


def split_location(records: DataFrame) -> DataFrame:
    """Add ``city`` and ``state`` from the first two parts of the location, without validation."""
    return records.withColumns(
        {
            "city": extract_location_part("location", 0),
            "state": extract_location_part("location", 1),
        }
    )


def clean_job_records(records: DataFrame) -> DataFrame:
    """Apply all cleaning steps. ``validate_jobs`` handles empty strings and values like 'N/A'."""
    # Clean text last: its Python UDF splits the generated code in two, which keeps both halves
    # under the JVM's method size limit for JIT compilation.
    return (
        records.transform(parse_posting_date)
        .transform(split_location)
        .withColumns(
            {name: F.when(~F.isnan(name), F.col(name)) for name in COORDINATE_COLUMNS}
        )
        .transform(normalize_salaries)
        .transform(clean_text)
    )


def transform_extractions(extracts: DataFrame) -> DataFrame:
    """Deduplicate to the first complete record per posting and extraction, then clean."""
    deduplicated = deduplicate_keep_first(
        extracts.filter(is_complete()), ["job_id", *EXTRACTION_KEY], ["record_id"]
    )
    return clean_job_records(deduplicated).select("record_id", *JOB_LISTINGS.columns)


def transform_page_records(
    records: DataFrame, rules: JobRules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate to the first complete record per posting and day in request order, then clean."""
    deduplicated = deduplicate_keep_first(
        records.filter(is_complete(rules)), JOB_LISTINGS.key, PAGE_ORDER
    )
    return clean_job_records(deduplicated).select(*JOB_LISTINGS.columns)


def validate_jobs(cleaned: DataFrame) -> DataFrame:
    """Nullify null placeholders and infinite coordinates, then add the table's ``violations``."""
    normalized = cleaned.withColumns(
        {c: nullify_null_words(c) for c in JOB_LISTINGS.text_columns}
    )
    normalized = normalized.withColumns(
        {name: finite_or_null(F.col(name)) for name in COORDINATE_COLUMNS}
    )
    return normalized.withColumn("violations", get_row_violations(JOB_LISTINGS))


def compute_funnel_stats(
    records: DataFrame,
    cleaned: DataFrame,
    group_by: Sequence[str],
    rules: JobRules = STANDARD_RULES,
) -> DataFrame:
    """Count the raw ``records`` per batch that were invalid, duplicates or kept in ``cleaned``."""
    input_stats = records.groupBy(*group_by).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_complete(rules)).alias("rows_invalid"),
    )
    count_exprs = {
        "rows_kept": F.count("*"),
        "jobs_with_salary": F.count("salary_min"),
        "unique_companies": F.count_distinct("company"),
        "unique_categories": F.count_distinct("category"),
    }
    output_stats = cleaned.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("posting_date").alias("earliest_posting"),
        F.max("posting_date").alias("latest_posting"),
    )
    return (
        input_stats.join(output_stats, list(group_by), "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            *group_by,
            "rows_read",
            "rows_invalid",
            "rows_read - rows_invalid - rows_kept AS duplicates_removed",
            *count_exprs,
            "earliest_posting",
            "latest_posting",
        )
    )
