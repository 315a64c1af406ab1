"""Tests for secondary accidents and duplicate groups on densely clustered reports, checked against brute force."""

from __future__ import annotations

import random

import pytest

from lanewise.accidents import duplicates, queries, secondary, sql
from lanewise.schemas import ACCIDENT_TYPES
from tests.support import assert_matches_sql, assert_rows, at, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write clusters of reports whose distances and time gaps straddle the thresholds of both queries."""
    rng, reports = random.Random(9), []
    for _ in range(45):
        lat = rng.uniform(0, 0.012)
        lon = rng.uniform(0, 0.012)
        start = rng.choice((0, 620, 1200, 7210)) + rng.uniform(0, 40)
        for _ in range(12):
            position = {
                "start_lat": lat + rng.choice((0, rng.uniform(0, 0.0006))),
                "start_lng": lon + rng.choice((0, rng.uniform(0, 0.0006))),
            }
            accident_id = (
                f"A-{len(reports)}"
                if rng.random() < 0.9
                else f"again-{rng.randrange(25)}"
            )
            reports.append(
                {
                    "accident_id": accident_id,
                    "start_time": at(round(start) + rng.choice((0, rng.randrange(50)))),
                    **position,
                }
            )
    return write_tables(tmp_path_factory.mktemp("crowded"), accidents_raw=reports)


@pytest.mark.parametrize("name", ["secondary_accidents", "accident_duplicate_groups"])
def test_clustered_reports_match_brute_force(spark, crowded_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, crowded_dir),
        getattr(sql, name.upper()),
        crowded_dir,
    )


def test_duplicate_reports_of_one_accident_are_not_paired(spark):
    column_exprs = {
        "accident_id": "'A-' || id",
        "start_time": "TIMESTAMP_NTZ '2024-03-04 10:00:00' + if(id = 0, 3600, id % 400) * INTERVAL 1 SECOND",
        "start_lat": "48 + id / 1e9",
        "start_lng": "11",
    }
    reports_df = spark.range(60_000).selectExpr(
        *[
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in ACCIDENT_TYPES.items()
        ]
    )
    assert_rows(
        secondary.secondary_accidents(reports_df).select(
            "accident_id", "earlier_accidents"
        ),
        [("A-0", 59_999)],
    )
    assert_rows(
        duplicates.duplicate_groups(reports_df)
        .select("group_id", "group_size")
        .distinct(),
        [("A-0", 1), ("A-1", 59_999)],
    )
