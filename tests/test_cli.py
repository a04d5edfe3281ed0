"""End-to-end CLI tests, from file ingestion to reports."""

import json

import pytest

from civicdesk.cli import main
from civicdesk.sources.datasets import dataset_path
from civicdesk.sources.tables import Table
from tests.support import assert_same_rows, make_raw_df, run_sql
from tests.test_daily_run import DOCUMENTS


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts exit code 0 and returns its stdout."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def uploads(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.json").write_text(json.dumps(DOCUMENTS))
    (tmp_path / "in" / "object.json").write_text("{}")
    return tmp_path / "in"


def test_daily_run_and_downstream_commands(spark, run, uploads, tmp_path):
    stage_counts = json.loads(run("daily", uploads, tmp_path, "--retries", 0))
    assert (stage_counts["files_rejected"], stage_counts["demandes_cleaned"]) == (1, 6)
    warehouse = tmp_path / "warehouse"
    assert "|2024 |12  |eau" in run(
        "report", "monthly_trend", warehouse, "--year", 2024
    )
    assert "|6  |" in run(
        "sql", warehouse, "select count(*) as n from demandes_cleaned"
    )
    assert "n_by_location" in run("reconcile", warehouse)
    run("backfill", uploads, tmp_path / "history")
    assert spark.read.parquet(f"{tmp_path}/history").count() == 3
    assert json.loads(run("withdraw", uploads, tmp_path, "good.json")) == {"removed": 9}
    assert len(json.loads(run("history", tmp_path / "collection"))["history"]) == 2
    (tmp_path / "store").mkdir()
    assert json.loads(
        run("store", uploads, "json", "--option", f"path={tmp_path}/store")
    ) == {"inserted": 9}


def test_failure_returns_nonzero_exit_code(spark, uploads, tmp_path):
    collection_path = str(tmp_path / "collection")
    assert main(["load", str(tmp_path / "nowhere"), collection_path]) == 1
    assert (
        main(["load", str(uploads / "object.json"), collection_path, "--strict"]) == 1
    )


def test_streams_files_into_imported_collection(spark, run, uploads, tmp_path):
    (tmp_path / "export.json").write_text('{"_id": "OLD", "type": "eau"}\n\n')
    assert (
        main(["import", str(uploads / "object.json"), str(tmp_path / "collection")])
        == 1
    )
    run("import", tmp_path / "export.json", tmp_path / "collection", "--buckets", 2)
    run("stream", "load", uploads, tmp_path)
    assert (
        json.loads(
            run("ingest", tmp_path / "raw", "--collection", tmp_path / "collection")
        )["n_total"]
        == 10
    )
    assert (
        Table(spark, f"{tmp_path}/quarantine/load").read().first().file_name
        == "object.json"
    )
    assert json.loads(run("load", uploads, tmp_path / "collection"))["n_inserted"] == 0
    run("export", tmp_path / "collection", tmp_path / "backup")
    assert spark.read.text(f"{tmp_path}/backup").count() == 10


@pytest.mark.parametrize("command", ["merge", "refresh", "cluster"])
def test_table_maintenance_commands(spark, run, tmp_path, command):
    make_raw_df(spark, [{}, {"type": None}]).write.parquet(f"{tmp_path}/raw")
    run(command, tmp_path / "raw", tmp_path / "table")
    assert Table(spark, f"{tmp_path}/table").read().count() == 1


def test_conform_publishes_tables_over_jdbc(spark, run, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    make_raw_df(spark, [{"latitude": 15.5}, {"statut": "closed"}, {}]).write.parquet(
        f"{tmp_path}/raw"
    )
    (tmp_path / "options.json").write_text('{"create": "true"}')
    jdbc_url = "jdbc:derby:memory:declared"
    options = ("--jdbc-options", tmp_path / "options.json")
    run("conform", tmp_path / "raw", jdbc_url, tmp_path / "quarantine", *options)
    assert "|33.33 " in run("report", "top_type_locations", jdbc_url, *options)
    assert "|Aval   |3 " in run("report", "top_communes", jdbc_url, *options)
    assert "|15.5000000|" in run(
        "sql",
        jdbc_url,
        "select latitude from demandes_cleaned where statut = 'open'",
        *options,
    )


def test_report_and_query_write_to_output_directory(spark, run, awkward_dir, tmp_path):
    run("process", dataset_path(awkward_dir, "raw_requests"), tmp_path / "warehouse")
    run(
        "report",
        "status_share",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "report",
    )
    run("query", "status_share", awkward_dir, "--output", tmp_path / "query")
    for output in ("report", "query"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{output}"),
            run_sql(awkward_dir, "status_share"),
        )
