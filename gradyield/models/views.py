"""SQL definitions of the staging and job-market models, for use as catalog views.

A catalog view is stored as SQL text, so it cannot be created from a DataFrame. The tests compare
each view with the function of the same name. ``{ns}`` is a placeholder for the table namespace.
"""

import re
from collections.abc import Mapping

from gradyield.functions.numbers import whole_amount_sql
from gradyield.functions.places import STATE_MAP_SQL
from gradyield.models.staging import LOOKUP_TYPES, ROI_METRICS_SQL
from gradyield.models.taxonomy import UNMAPPED
from gradyield.schemas import INSTITUTIONS, PROJECTION_MEASURES


def _occupation_group_join_sql(
    table: str, columns: str, lookup_table: str, join_key: str
) -> str:
    return f"""
        SELECT {columns}, coalesce(occupation_group, '{UNMAPPED}') AS occupation_group
        FROM {{ns}}.{table} LEFT JOIN {{ns}}.{lookup_table} USING ({join_key})"""


def _salary_quantiles_sql(date_col: str, quantiles: Mapping[str, float]) -> str:
    """Build SQL for exact quantiles per category and date, bucketed as in ``operators.quantiles``."""

    def value_at_rank_sql(rank: str) -> str:
        return f"min(salary) FILTER (WHERE {rank} < rows_up_to)"

    def quantile_sql(name: str, probability: float) -> str:
        position = f"(group_size - 1) * double({probability})"
        low = value_at_rank_sql(f"floor({position})")
        high = value_at_rank_sql(f"ceil({position})")
        return f"{low} + ({high} - {low}) * max(({position}) % 1) AS {name}"

    return f"""
        WITH counts AS (
            SELECT category, {date_col} AS day, salary_avg AS salary, count(*) AS n,
                   int(signum(salary_avg) * log1p(abs(salary_avg)) * 1024) AS band
            FROM {{ns}}.job_listings WHERE salary_avg IS NOT NULL
            GROUP BY category, {date_col}, salary_avg
        ), bands AS (
            SELECT category, day, band,
                   sum(sum(n)) OVER (PARTITION BY category, day ORDER BY band) - sum(n) AS below,
                   sum(sum(n)) OVER (PARTITION BY category, day) AS group_size
            FROM counts GROUP BY category, day, band
        ), ranked AS (
            SELECT c.*, group_size, below
                   + sum(n) OVER (PARTITION BY c.category, c.day, c.band ORDER BY salary) rows_up_to
            FROM counts c
            JOIN bands b ON c.category <=> b.category AND c.day <=> b.day AND c.band = b.band
        )
        SELECT category, day AS {date_col}, max(group_size) AS job_count,
               sum(n * salary) / sum(n) AS avg_salary,
               {", ".join(quantile_sql(name, probability) for name, probability in quantiles.items())}
        FROM ranked GROUP BY category, day"""


_STATE_NAME_SQL = f"coalesce(try_element_at({STATE_MAP_SQL}, state), state) AS state"
_QUARTILES = {"q1_salary": 0.25, "median_salary": 0.5, "q3_salary": 0.75}

VIEW_SQL = {
    "stg_institution": f"""
        SELECT {", ".join(_STATE_NAME_SQL if c == "state" else c for c in INSTITUTIONS.columns)},
               {", ".join(f"{sql} AS {name}" for name, sql in ROI_METRICS_SQL.items())}
        FROM {{ns}}.institutions""",
    "stg_jobs": _occupation_group_join_sql(
        "job_listings",
        """job_id, state, city, category, try_cast(round(salary_avg) AS bigint) AS salary_avg,
           posting_date, load_date""",
        "lookup_job_categories",
        "category",
    ),
    "stg_layoffs": _occupation_group_join_sql(
        "layoff_events",
        "state, city, industry, number_of_workers, effective_date",
        "lookup_industries",
        "industry",
    ),
    "stg_projections": _occupation_group_join_sql(
        "employment_projections",
        f"""occupation_title, occupation_code,
            {", ".join(f"{whole_amount_sql(name)} AS {name}" for name in PROJECTION_MEASURES)},
            typical_entry_level_education, load_timestamp""",
        "lookup_occupations",
        "occupation_title",
    ),
    "stg_lookups": " UNION ALL ".join(
        f"""SELECT '{lookup_type}' AS lookup_type, {spec.key[0]} AS raw_value, occupation_group
            FROM {{ns}}.{spec.name}"""
        for lookup_type, spec in LOOKUP_TYPES.items()
    ),
    "vw_skill_demand_index": f"""
        SELECT d.category, d.load_date, d.job_count, company_count, d.avg_salary, median_salary,
               min_salary, max_salary, jobs_with_salary
        FROM (
            SELECT category, load_date, count(*) AS job_count,
                   count(DISTINCT company) AS company_count, avg(salary_avg) AS avg_salary,
                   min(salary_min) AS min_salary, max(salary_max) AS max_salary,
                   count(salary_avg) AS jobs_with_salary
            FROM {{ns}}.job_listings WHERE category IS NOT NULL GROUP BY category, load_date
        ) d
        LEFT JOIN ({_salary_quantiles_sql("load_date", {"median_salary": 0.5})}) m
        ON d.category = m.category AND d.load_date <=> m.load_date""",
    "vw_salary_trends": f"""
        SELECT * FROM ({_salary_quantiles_sql("posting_date", _QUARTILES)})
        WHERE posting_date IS NOT NULL""",
    "vw_job_market_by_location": """
        SELECT state, city, load_date, count(*) AS job_count,
               count(DISTINCT category) AS category_count, count(DISTINCT company) AS company_count,
               avg(salary_avg) AS avg_salary
        FROM {ns}.job_listings WHERE state IS NOT NULL GROUP BY state, city, load_date""",
    "vw_company_hiring_trends": """
        SELECT company, load_date, count(*) AS active_positions,
               count(DISTINCT category) AS categories_hiring, avg(salary_avg) AS avg_offered_salary,
               count(DISTINCT state) AS locations_count
        FROM {ns}.job_listings WHERE company IS NOT NULL GROUP BY company, load_date""",
}

OUTLOOK_DETAIL = "institution_outlook_detail"
OUTLOOK_DETAIL_SQL = """
    SELECT institution_id, mart.institution_name, institution_state, city, zip_code, region_id,
           website, school_type, ownership, student_size, admission_rate, tuition_in_state,
           tuition_out_of_state, avg_net_price, federal_grants, loans_amount, earnings_6yrs,
           earnings_10yrs, median_debt, completion_rate, roi_in_state, roi_out_of_state,
           debt_to_earnings_ratio, value_index, occupation_group, job_postings, avg_job_salary,
           employees_laid_off, layoff_to_posting_ratio, employment_2024, employment_2034,
           employment_pct_change, median_annual_wage_2024
    FROM {ns}.degree_roi_outlook mart LEFT JOIN {ns}.institutions USING (institution_id)"""


def tables_of(view: str) -> set[str]:
    """Return the names of the source tables that a view depends on."""
    return set(re.findall(r"\{ns\}\.(\w+)", VIEW_SQL[view]))
