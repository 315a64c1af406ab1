"""Tests for the physical plans of queries that must scale to large tables."""

from __future__ import annotations

import re

import pytest

from lanewise.cli import named_queries
from tests.support import data_folder


def get_query_plan(spark, name: str, capsys) -> str:
    named_queries()[name](spark, data_folder("sf0.001")).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["ping_segment_match", "ping_line_match", "car_trips", "accident_clearance_times"],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, capsys, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|SinglePartition",
        get_query_plan(spark, name, capsys),
    )


def test_matching_broadcasts_small_candidate_set_and_shuffles_once(spark, capsys):
    plan = get_query_plan(spark, "nearest_segments", capsys)
    assert "BroadcastHashJoin" in plan and "Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_matching_uses_salted_join_for_large_candidate_set(shuffling_spark, capsys):
    assert re.search(
        r"hashpartitioning\(_cell#\d+L, _salt#",
        get_query_plan(shuffling_spark, "nearest_segments", capsys),
    )


def test_windows_are_not_partitioned_by_car_id_alone(spark, capsys):
    windows = re.findall(
        r"windowspecdefinition\((car_id#\d+L, \w+)",
        get_query_plan(spark, "car_trips", capsys),
    )
    assert {window.split(", ")[1] for window in windows} == {"_slice", "_lane"}


def test_reports_prune_unused_columns(spark, capsys):
    assert (
        "ReadSchema: struct<start_time:timestamp_ntz,state:string>"
        in get_query_plan(spark, "top_years_per_state", capsys)
    )
