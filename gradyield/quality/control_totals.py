"""Row counts and control totals that let consumers reconcile data read from the views."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.operators.joins import union_by_name

CONTROL_COLUMNS = {
    "stg_institution": "student_size",
    "stg_jobs": "salary_avg",
    "stg_layoffs": "number_of_workers",
    "stg_projections": "median_annual_wage_2024",
    "stg_lookups": "NULL",
    "vw_skill_demand_index": "job_count",
    "vw_salary_trends": "job_count",
    "vw_job_market_by_location": "job_count",
    "vw_company_hiring_trends": "active_positions",
}


def compute_view_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return ``view_name``, ``row_count`` and ``control_total`` for each view in a namespace."""
    return union_by_name(
        *(
            spark.table(f"`{namespace}`.{view}").selectExpr(
                f"'{view}' AS view_name",
                "count(*) AS row_count",
                f"sum(double({column})) AS control_total",
            )
            for view, column in CONTROL_COLUMNS.items()
        )
    )
