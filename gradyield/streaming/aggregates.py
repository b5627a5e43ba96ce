"""Aggregates maintained incrementally, without reprocessing the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.feeds import layoffs
from gradyield.models import outlook
from gradyield.plans.batches import is_in_loads
from gradyield.schemas import LAYOFF_EVENTS, TableSpec
from gradyield.session import materialize
from gradyield.sources.dataset import TableProvider
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming.runner import MicroBatch, run_available_batches


def maintain_skill_demand(warehouse: Warehouse, jobs: DataFrame) -> DataFrame:
    """Maintain job demand and salary statistics per category and day.

    An exact distinct company count with arbitrarily late data needs state for every company and
    day. That state is stored in a table partitioned by day, so past days add no processing cost
    and each batch recomputes only the affected partitions.
    """
    group_keys = ["category", "load_date"]
    job_metrics = jobs.selectExpr(
        *group_keys,
        "company",
        "1L AS job_count",
        "salary_avg AS salary_sum",
        "salary_min AS min_salary",
        "salary_max AS max_salary",
        "bigint(salary_avg IS NOT NULL) AS jobs_with_salary",
    )
    agg_exprs = (
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        *(
            F.sum(name).alias(name)
            for name in ("job_count", "salary_sum", "jobs_with_salary")
        ),
    )

    def aggregate_demand(company_totals: DataFrame) -> DataFrame:
        daily_totals = company_totals.groupBy(*group_keys).agg(
            F.count("company").alias("company_count"), *agg_exprs
        )
        return daily_totals.selectExpr(
            *group_keys,
            "job_count",
            "company_count",
            "try_divide(salary_sum, jobs_with_salary) AS avg_salary",
            "min_salary",
            "max_salary",
            "jobs_with_salary",
        )

    state_table = warehouse.table(
        TableSpec.of(
            "company_days",
            "Daily totals",
            job_metrics,
            partition="load_date",
            listed=False,
        )
    )
    demand_table = warehouse.table(
        TableSpec.of("live_skill_demand", "Daily demand", aggregate_demand(job_metrics))
    )

    def process_batch(batch: MicroBatch) -> None:
        affected_days = state_table.partitions_of(batch.rows)
        combined_df = state_table.read(affected_days).unionByName(batch.rows)
        batch.write_once(
            state_table,
            combined_df.groupBy(*group_keys, "company").agg(*agg_exprs),
            affected_days,
        )
        unchanged_df = demand_table.read().filter(
            ~is_in_loads(batch.rows, "load_date", affected_days)
        )
        demand_table.replace(
            unchanged_df.unionByName(aggregate_demand(state_table.read(affected_days)))
        )

    run_available_batches(warehouse, "skill_demand", job_metrics, process_batch)
    return demand_table.read()


def maintain_group_outlook(
    warehouse: Warehouse, jobs: DataFrame, tables: TableProvider
) -> DataFrame:
    """Maintain the national group outlook from streaming ``jobs`` and static ``tables``.

    The state is one row of totals per category, so lookup changes apply from the next batch.
    """
    streaming_totals = outlook.job_totals(jobs)
    static_totals = materialize(outlook.background_totals(tables), "background-totals")

    def build_outlook(job_totals: DataFrame) -> DataFrame:
        return outlook.outlook_from_totals(
            job_totals, static_totals, tables["lookup_job_categories"]
        )

    baseline_df = build_outlook(
        warehouse.spark.createDataFrame([], streaming_totals.schema)
    )
    table = warehouse.table(
        TableSpec.of("live_group_outlook", "Outlook per group", baseline_df)
    )

    def process_batch(batch: MicroBatch) -> None:
        table.replace(build_outlook(batch.rows))

    run_available_batches(
        warehouse, "group_outlook", streaming_totals, process_batch, "complete"
    )
    return (table if table.folder.locations() else table.replace(baseline_df)).read()


def maintain_weekly_layoffs(warehouse: Warehouse, raw_layoffs: DataFrame) -> DataFrame:
    """Maintain notice and worker counts per state and week; amendments supersede earlier figures.

    The latest record of each notice is stored in a table partitioned by year, and each batch
    recomputes only the affected years.
    """
    notices = (
        layoffs.transform(raw_layoffs)
        .select(*LAYOFF_EVENTS.key, *layoffs.ARRIVAL_ORDER, "number_of_workers")
        .filter("effective_date IS NOT NULL")
        .withColumn("week_start", F.expr("trunc(date(effective_date), 'week')"))
        .withColumn("year", F.year("week_start"))
    )

    def aggregate_weekly(df: DataFrame) -> DataFrame:
        return df.groupBy("state", "week_start", "year").agg(
            F.count("*").alias("notices"), F.sum("number_of_workers").alias("workers")
        )

    notices_table = warehouse.table(
        TableSpec.of(
            "live_notices", "Newest lines", notices, partition="year", listed=False
        )
    )
    weekly_table = warehouse.table(
        TableSpec.of(
            "live_weekly_layoffs",
            "Layoffs per week",
            aggregate_weekly(notices),
            partition="year",
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        years = notices_table.partitions_of(batch.rows)
        notices_table.replace(
            layoffs.newest_notices(notices_table.read(years).unionByName(batch.rows)),
            years,
        )
        weekly_table.replace(aggregate_weekly(notices_table.read(years)), years)

    run_available_batches(warehouse, "weekly_layoffs", notices, process_batch)
    return weekly_table.read().drop("year")
