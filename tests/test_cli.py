"""Tests for the command-line interface."""

from types import SimpleNamespace

import pytest

from gradyield import cli


@pytest.fixture
def run(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    warehouse_args = [
        "--root",
        str(tmp_path / "warehouse"),
        "--namespace",
        warehouse.namespace,
    ]
    yield lambda *args: cli.main([*warehouse_args, *args])
    spark.catalog.setCurrentDatabase("default")


def test_missing_file_returns_error_exit_code(run, tmp_path):
    assert run("load-csv", "layoffs", str(tmp_path / "absent.csv")) == 1


def test_cluster_requires_explicit_warehouse_root(tmp_path, monkeypatch, caplog):
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    monkeypatch.setattr(cli, "build_session", lambda settings: cluster_session)
    monkeypatch.chdir(tmp_path)
    assert cli.main(["snapshot"]) == 2
    assert "--root" in caplog.text
    assert not list(tmp_path.iterdir())
