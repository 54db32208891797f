"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tests.helpers import get_executed_plan
from twintext.queries import ensembles, runs, tokens


def find_exchanges(plan):
    return re.findall(r"\bExchange (.*)", plan)


@pytest.mark.parametrize("query", [tokens.subword_encoding])
def test_row_wise_jobs_shuffle_only_to_repartition_small_input(spark, tables, query):
    (exchange,) = find_exchanges(get_executed_plan(query(spark, tables.folder)))
    assert "REPARTITION_BY_NUM" in exchange


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(runs.epoch_auc(session, tables.folder))
    assert "EqualTo(phase,valid)" in plan
    assert (
        "ReadSchema: struct<pair_id:bigint,label:int>" in plan
        and "emitted_at" not in plan
    )


@pytest.mark.parametrize(
    "query", [runs.cv_summary, runs.run_stage_durations, ensembles.roc_curve]
)
def test_windows_operate_on_single_slice_or_slice_summaries(spark, tables, query):
    plan = get_executed_plan(query(spark, tables.folder))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
