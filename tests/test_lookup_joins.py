"""Tests for joining a lookup table that fits under the broadcast limit only when normalized into smaller tables."""

from __future__ import annotations

from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.joins import BROADCAST_LIMIT_SETTING, join_normalized_lookup
from lanewise.plans.workspace import materialize
from lanewise.vehicles.matching import match_pings
from tests.support import assert_rows, sorted_rows


def with_broadcast_limit(spark, limit_bytes: int):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(limit_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_normalized_lookup_join_preserves_nulls_and_duplicates(spark, capsys):
    session = with_broadcast_limit(spark, 5000)
    columns = (
        "id div 8 AS key",
        "nullif(id div 16, 2) AS note",
        "nullif(id % 5, 0) AS item",
        "space(99) AS text",
    )
    lookup = materialize(session.range(200).selectExpr(*columns))
    keys_df = session.range(-3, 30).toDF("key")
    joined = join_normalized_lookup(keys_df, lookup, "key", ["note"])
    assert lookup.size > 5000
    assert_rows(joined.select(lookup.frame.columns), sorted_rows(lookup.frame))
    joined.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_match_pings_shuffles_once_when_normalized_candidates_fit_broadcast_limit(
    spark, capsys
):
    def run_matching(session):
        endpoint_exprs = ("'0'", "string(id / 100)", "'0'", "string((id + 1) / 100)")
        column_names = (
            "road_id",
            "start_lat",
            "start_lon",
            "end_lat",
            "end_lon",
            "speed_limit",
            "road_name",
        )
        roads = (
            session.range(20)
            .selectExpr("id", *endpoint_exprs, "50D", "'Road'")
            .toDF(*column_names)
        )
        ping_exprs = (
            "'0.0001' AS lat",
            "string(id / 2000 + 0.0001) AS lon",
            "1D AS speed",
        )
        pings = session.range(400).selectExpr(
            "id AS ping_id", "id % 397 AS car_id", "0 AS ts", *ping_exprs
        )
        return match_pings(pings, SegmentIndex(roads)).select(
            "ping_id", "road_id", "avg_distance"
        )

    result_df = run_matching(with_broadcast_limit(spark, 12_000))
    result_df.explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    assert_rows(result_df, sorted_rows(run_matching(spark)))
