"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from logkiln.functions.text import fingerprint
from logkiln.jobs import analysis, health, loading, parsing, previews, upkeep
from logkiln.jobs.workspace import load_bronze, load_silver
from logkiln.operators.id_sets import IdDifference
from logkiln.operators.silver import get_first_parse, find_duplicate_ids
from logkiln.parsers import MIXED_LAYOUTS, FirstMatch, RegexLayout
from logkiln.reports.search import TokenIndex
from tests.helpers import LARGE_SCALE_SETTINGS, get_query_plan, settings

TEXT_COLUMN_PATTERN = re.compile(r"\b(raw_text|message|reply)\b")


def get_physical_plans(spark, job, data_dir) -> list:
    """Return the physical plans for the writes and result of `job`, with AQE and auto-broadcast disabled."""
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        dfs.append(writer._df)
        original_parquet(writer, path)

    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_parquet)
        dfs.append(job(spark, data_dir))
        return [df._jdf.queryExecution().executedPlan() for df in dfs]


def find_text_shuffles(spark, job, data_dir) -> list[str]:
    """Return the plan subtree of each Exchange in `job` that shuffles a log text column."""

    def find_shuffles(node):
        if node.nodeName() == "Exchange" and TEXT_COLUMN_PATTERN.search(
            node.schema().catalogString()
        ):
            yield node.toString()
        for i in range(node.children().size()):
            yield from find_shuffles(node.children().apply(i))

    return [
        subtree
        for plan in get_physical_plans(spark, job, data_dir)
        for subtree in find_shuffles(plan)
    ]


@pytest.mark.parametrize(
    "job", [upkeep.rebuild_silver, health.audit_layers, analysis.collapse_repeats]
)
def test_comparisons_shuffle_fingerprints_instead_of_text(spark, awkward_data, job):
    assert find_text_shuffles(spark, job, awkward_data) == []


@pytest.mark.parametrize(
    "job",
    [
        parsing.promote_model,
        previews.parse_model,
        health.parser_agreement,
        analysis.search_logs,
    ],
)
def test_records_and_replies_are_filtered_by_id_before_shuffle(
    spark, awkward_data, job
):
    dataset_shuffles = [
        plan
        for plan in find_text_shuffles(spark, job, awkward_data)
        if re.search(r"raw_text|reply", plan)
    ]
    assert dataset_shuffles and all(
        "BroadcastHashJoin [_word" in plan for plan in dataset_shuffles
    )


def test_pending_rows_are_parsed_without_shuffle_or_python_udf(spark, awkward_data):
    plan = get_query_plan(
        FirstMatch(MIXED_LAYOUTS).parse(previews.pending_rows(spark, awkward_data))
    )
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert "GreaterThanOrEqual(id" in plan


def test_bulk_load_is_promoted_without_join(spark, awkward_data):
    bronze = load_bronze(spark, awkward_data)
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_query_plan(IdDifference(bronze, bronze.filter("id <= 0")).missing())
    assert "Join" not in plan and "GreaterThan(id" in plan


def test_expensive_expressions_are_evaluated_once_per_row(spark, awkward_data):
    filtered = (
        RegexLayout()
        .parse(load_bronze(spark, awkward_data))
        .filter("level = 'ERROR' AND service != ''")
    )
    assert get_query_plan(filtered).count("regexp_extract") == 1
    assert (
        "".join(
            map(str, get_physical_plans(spark, previews.decode_replies, awkward_data))
        ).count("from_json")
        == 1
    )
    assert (
        get_query_plan(analysis.service_level_counts(spark, awkward_data)).count(
            "Expand"
        )
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_data):
    plan = get_query_plan(analysis.error_bursts(spark, awkward_data))
    assert "In(level, [ERROR,FATAL])" in plan and "message" not in plan
    assert "raw_text" not in get_query_plan(health.backlog_history(spark, awkward_data))
    assert "TakeOrderedAndProject" in get_query_plan(
        loading.show_silver(spark, awkward_data)
    )


def test_index_lookup_uses_partition_pruning(spark, awkward_data, tmp_path):
    index = TokenIndex(spark, str(tmp_path / "index")).build(
        load_silver(spark, awkward_data)
    )
    plan = get_query_plan(index.lookup(["Timeout"]))
    assert (
        re.search(r"PartitionFilters: \[[^]]*initial#\d+ = t", plan)
        and "EqualTo(token,timeout)" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        analysis.cofailing_services,
        analysis.error_context,
        analysis.search_logs,
        analysis.stitch_stack_traces,
        health.reingested_batches,
        health.source_freshness,
        previews.pending_rows,
    ],
)
def test_no_broadcast_above_size_threshold(spark, awkward_data, job):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_query_plan(job(spark, awkward_data))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def max_id_partitions(spark, job, data_dir, ids_per_task: int) -> int:
    """Return the largest partition count that `job` uses when hash partitioning by id."""
    with settings(spark, {"spark.logkiln.idsPerTask": str(ids_per_task)}):
        plans = "".join(
            plan.toString() for plan in get_physical_plans(spark, job, data_dir)
        )
    return max(map(int, re.findall(r"hashpartitioning\(id#\d+L, (\d+)\)", plans)))


def test_audit_limits_ids_per_task(spark, awkward_data):
    assert (
        max_id_partitions(
            spark,
            health.audit_layers,
            awkward_data,
            load_silver(spark, awkward_data).count() // 40,
        )
        >= 40
    )


def test_find_duplicate_ids_limits_ids_per_task(spark, awkward_data):
    silver = load_silver(spark, awkward_data)
    assert (
        max_id_partitions(
            spark,
            lambda *_: find_duplicate_ids(silver).frame,
            awkward_data,
            silver.count() // 40,
        )
        >= 40
    )


def test_get_first_parse_does_not_sort_text_columns(spark, awkward_data):
    plan = get_query_plan(
        get_first_parse(load_silver(spark, awkward_data), digest=fingerprint("message"))
    )
    above_last_sort = plan[: plan.rindex("Sort ")]
    assert not TEXT_COLUMN_PATTERN.search(above_last_sort)
