"""Restartable end-to-end refresh, from the landing tables to the mart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gradyield.plans import file_load, institution_load, job_load, snapshot
from gradyield.plans.batches import LoadReport
from gradyield.plans.build import ModelTestResults, build_models, run_model_tests
from gradyield.session import run_concurrently
from gradyield.sources.dataset import TableProvider
from gradyield.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The four load reports, the built models by name, and their test results."""

    jobs: job_load.JobLoadReport
    institutions: LoadReport
    projections: LoadReport
    layoffs: LoadReport
    models: dict[str, DataFrame]
    tests: ModelTestResults


def refresh_warehouse(
    warehouse: Warehouse, landing_tables: TableProvider
) -> RefreshResult:
    """Load the four feeds concurrently; once all have succeeded, build, test and snapshot.

    Each table tracks its completed loads, so rerunning after an interruption resumes with the
    unfinished ones. Data test failures are reported but do not abort the run. The snapshot history
    is seeded with the rows that predate the first refresh, then updated for every loaded day.
    """
    snapshot.begin_history(warehouse, warehouse["institutions"])
    load_reports = run_concurrently(
        warehouse.spark,
        lambda: job_load.load_pages(
            warehouse, landing_tables["job_pages"], skip_finished=True
        ),
        lambda: institution_load.load_pages(
            warehouse, landing_tables["institution_pages"], skip_finished=True
        ),
        lambda: file_load.load_lines(
            warehouse, file_load.PROJECTIONS, landing_tables["projection_lines"]
        ),
        lambda: file_load.load_lines(
            warehouse, file_load.LAYOFFS, landing_tables["layoff_lines"]
        ),
    )
    tables = warehouse.source_tables()
    models, _ = run_concurrently(
        warehouse.spark,
        lambda: build_models(warehouse, source=tables),
        lambda: _update_snapshot(warehouse, tables["institutions"]),
    )
    return RefreshResult(*load_reports, models, run_model_tests(tables, built=models))


def _update_snapshot(warehouse: Warehouse, current_df: DataFrame) -> None:
    snapshot.snapshot_loads(warehouse, institution_load.loaded_days(warehouse))
    # Also capture rows that were imported into the table rather than loaded from the feed.
    snapshot.snapshot_table(warehouse, current_df)
