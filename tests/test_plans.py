"""Tests for the physical plan optimizations and checkpointing needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col

from civicdesk.functions.json_fields import needs_fallback_parser
from civicdesk.operators.harmonize import harmonize, unpack_documents
from civicdesk.plans import insights, reporting
from civicdesk.sources.datasets import read_dataset
from civicdesk.sources.scratch import materialize, get_scratch_root
from tests.support import get_physical_plan


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(reporting.top_communes(spark, sample_dir))
    assert "ReadSchema: struct<type:string,commune:string,date:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(type), IsNotNull(date), IsNotNull(commune)]" in plan
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "partial_count" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "report", [reporting.requests_by_month, reporting.monthly_trend]
)
def test_single_year_report_pushes_down_date_range(spark, sample_dir, settings, report):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(date,2025-), LessThan(date,2025.)" in get_physical_plan(
        report(spark, sample_dir)
    )


def test_harmonize_parses_once_without_shuffle_and_rarely_needs_python_fallback(
    spark, sample_dir
):
    stored_df = read_dataset(spark, sample_dir, "stored_docs")
    plan = get_physical_plan(
        harmonize(unpack_documents(stored_df)).filter(
            "type is not null and date is not null"
        )
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan
    assert re.findall(r"Python \[\w+\((CASE WHEN)?", plan) == ["CASE WHEN"]
    assert (
        stored_df.filter(needs_fallback_parser(col("doc"))).count()
        < 0.1 * stored_df.count()
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*20, Partial",
        get_physical_plan(insights.audit_sample(spark, sample_dir)),
    )


def test_materialize_checkpoints_to_shared_directory(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert get_scratch_root(spark) in spark.sparkContext.getCheckpointDir()


def test_scratch_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)
