"""Publish views, rebuild marts and run data tests."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from gradyield.models import marts, staging, views
from gradyield.quality.model_tests import TESTED_MODELS, TESTS, DataTest, run_tests
from gradyield.schemas import INSTITUTIONS, TABLE_SPECS, TableSpec
from gradyield.session import materialize, run_concurrently
from gradyield.sources.catalog import create_namespace, register_view
from gradyield.sources.dataset import Dataset, TableProvider
from gradyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = {"staging": staging.MODELS, "marts": marts.MODELS}
MODELS = staging.MODELS | marts.MODELS


@dataclass(frozen=True)
class ModelTestResults:
    """Outcome of a test run: one ``results`` row per data test, and the ``failed`` tests."""

    results: DataFrame
    failed: list[DataTest]
    models: Mapping[str, DataFrame]

    @property
    def passed(self) -> bool:
        return not self.failed

    def failures(self, test: DataTest) -> DataFrame:
        """Return the rows or values that fail the given test."""
        return test.failures(self.models[test.model])


def publish_views(
    warehouse: Warehouse,
    names: Iterable[str] = views.VIEW_SQL,
    source: TableProvider | None = None,
) -> None:
    """Register models as views in the warehouse namespace, so they reflect later table changes.

    If ``source`` is a ``Dataset``, its tables are registered in the namespace at their existing
    locations. This is intended for a namespace that does not store those tables itself.
    """
    spark, names = warehouse.spark, list(names)
    create_namespace(spark, warehouse.namespace, warehouse.path)
    for table in set().union(*map(views.tables_of, names)):
        if isinstance(source, Dataset):
            source.register(table, warehouse.namespace)
        else:
            warehouse.table(TABLE_SPECS[table]).register()
    for name in names:
        register_view(spark, warehouse.namespace, name, views.VIEW_SQL[name])


def publish_outlook_detail(warehouse: Warehouse) -> None:
    """Register the view that joins the main mart to institution attributes, if both tables exist."""
    spark = warehouse.spark
    namespace = warehouse.namespace
    required_tables = ("degree_roi_outlook", INSTITUTIONS.name)
    if all(
        spark.catalog.tableExists(f"`{namespace}`.{table}") for table in required_tables
    ):
        register_view(spark, namespace, views.OUTLOOK_DETAIL, views.OUTLOOK_DETAIL_SQL)


def select_models(selection: Iterable[str] = ()) -> list[str]:
    """Expand layer names ('staging', 'marts') to model names; no selection means all models."""
    names = [
        name for selector in selection for name in LAYERS.get(selector, [selector])
    ] or list(MODELS)
    unknown = [name for name in names if name not in MODELS]
    if unknown:
        raise ValueError(f"unknown models: {', '.join(unknown)}")
    return list(dict.fromkeys(names))


def build_models(
    warehouse: Warehouse,
    selection: Iterable[str] = (),
    source: TableProvider | None = None,
) -> dict[str, DataFrame]:
    """Publish staging models as views and rebuild marts as tables; return them by name.

    Reads the warehouse's own tables unless another ``source`` is given. The previous version of a
    mart stays readable until its rebuild succeeds.
    """
    tables = warehouse.source_tables() if source is None else source

    def build_model(name: str) -> DataFrame:
        df = MODELS[name](tables)
        if name in staging.MODELS:
            return df
        spec = TableSpec.of(
            name, "Mart with one row per institution and occupation group", df
        )
        return warehouse.table(spec.described(marts.COLUMN_COMMENTS)).replace(df).read()

    names = select_models(selection)
    publish_staging = partial(
        publish_views, warehouse, staging.MODELS.keys() & set(names), source
    )
    _, *built = run_concurrently(
        warehouse.spark,
        publish_staging,
        *(partial(build_model, name) for name in names),
    )
    publish_outlook_detail(warehouse)
    return dict(zip(names, built))


def run_model_tests(
    tables: TableProvider,
    selection: Iterable[str] = (),
    built: Mapping[str, DataFrame] | None = None,
) -> ModelTestResults:
    """Run all data tests for the selected models, even if some fail. Reuses ``built`` models."""
    built = built or {}
    names = [name for name in select_models(selection) if name in TESTED_MODELS]
    if not names:
        raise ValueError("no tests are declared on the selected models")
    models = {
        name: built[name] if name in built else MODELS[name](tables) for name in names
    }
    results = materialize(run_tests(models), "test-results")
    failed_keys = (
        results.filter("NOT passed")
        .select("model", "column_name", "test")
        .take(len(TESTS))
    )
    failed = [
        test for test in TESTS if (test.model, test.column, test.kind) in failed_keys
    ]
    log.info(
        "data tests %s",
        f"failed: {', '.join(map(str, failed))}" if failed else "passed",
    )
    return ModelTestResults(results, failed, models)


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register all stored tables and all views in a new session's catalog, without rebuilding."""
    warehouse.register_tables()
    warehouse.spark.catalog.setCurrentDatabase(warehouse.namespace)
    publish_views(warehouse)
    publish_outlook_detail(warehouse)
