"""Tests that path matching materializes few rows.

The decoder aggregates consecutive pings on a segment into stays, which are merged across slice boundaries.
"""

from __future__ import annotations

from lanewise import schemas
from lanewise.functions.clock import SECOND
from lanewise.plans.workspace import materialize
from lanewise.vehicles import paths, untangle
from tests.support import assert_rows, at, frame


def record_stored_row_counts(monkeypatch, module) -> list[int]:
    """Patch the module's ``materialize`` and return a list that collects the row count of each call."""
    row_counts = []

    def materialize_spy(df, **metrics):
        materialized = materialize(df, **metrics)
        row_counts.append(materialized.rows)
        return materialized

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


def test_decoder_merges_stays_across_slices_without_materializing_pings(
    shuffling_spark, monkeypatch
):
    row_counts = record_stored_row_counts(monkeypatch, paths)
    roads = [
        (1, "0", "0", "0", "0.002", 50.0, "Road"),
        (2, "0", "0.002", "0", "0.004", 50.0, "Road"),
    ]
    # The first stay spans slices in two blocks. The second has a 5-minute gap, then a longer one, at slice boundaries.
    first_road_times = range(-200, 2000, 2)
    second_road_times = [
        *range(2020, 2500, 2),
        *range(2798, 3400, 2),
        *range(3700, 3800, 2),
    ]
    positions = [(second, "0.001") for second in first_road_times] + [
        (second, "0.003") for second in second_road_times
    ]
    pings = [
        (second, at(second), 7, at(second), "0", lon, 0.0) for second, lon in positions
    ]
    paths_df = paths.reconstruct_paths(
        frame(shuffling_spark, pings, schemas.PINGS_SCHEMA),
        frame(shuffling_spark, roads, schemas.SEGMENTS_SCHEMA),
    )
    expected = [
        (7, at(-200), 0, 1, at(-200), at(1998), 1100),
        (7, at(-200), 1, 2, at(2020), at(3398), 541),
        (7, at(3700), 0, 2, at(3700), at(3798), 50),
    ]
    assert_rows(paths_df, expected)
    assert max(row_counts) <= len(expected)


def test_vehicle_id_assignment_materializes_long_runs_once(spark, monkeypatch):
    row_counts = record_stored_row_counts(monkeypatch, untangle)
    rows = [(i, 7, 0.0, 0.0, i * 2 * SECOND) for i in range(1000)]
    pings_df = frame(
        spark,
        rows,
        "ping_id bigint, car_id bigint, latitude double, longitude double, micros bigint",
    )
    result_df = untangle.with_vehicle_id(pings_df, 30 * SECOND)
    assert_rows(result_df.drop("vehicle"), rows)
    assert result_df.select("vehicle").distinct().count() == 1
    assert [count for count in row_counts if count > 100] == [1000]
