"""Tests that unambiguous links skip the candidate search and that vehicle IDs match greedy linking."""

from __future__ import annotations

import random

from lanewise.functions.clock import SECOND
from lanewise.operators.sequences import SLICE_WIDTH
from lanewise.vehicles import untangle
from tests.support import frame, great_circle_km

POINTS_SCHEMA = (
    "ping_id bigint, car_id bigint, latitude double, longitude double, micros bigint"
)


def test_link_search_covers_only_run_endpoints_for_single_vehicle(spark, monkeypatch):
    search_row_counts = []
    original_search = untangle._possible_links

    def search_spy(earlier_df, later_df, gaps):
        search_row_counts.append(later_df.count())
        return original_search(earlier_df, later_df, gaps)

    monkeypatch.setattr(untangle, "_possible_links", search_spy)
    pings_df = frame(
        spark,
        [(n, 1, 0.0, n / 10_000, (10 + 2 * n) * SECOND) for n in range(200)],
        POINTS_SCHEMA,
    )
    assert (
        untangle.with_vehicle_id(pings_df, 30 * SECOND)
        .select("vehicle")
        .distinct()
        .count()
        == 1
    )
    assert search_row_counts == [1, 1]


def test_vehicle_ids_match_brute_force_greedy_linking(shuffling_spark):
    rng, rows = random.Random(3), []
    for car_id in range(30):
        micros = SLICE_WIDTH - rng.randrange(60) * SECOND // 2
        for _ in range(25):
            micros += rng.choice(
                (0, 1, 2, 3, 4, 4, 4, 4, 4, 4, 5, 6, 70)
            ) * SECOND // 2 + rng.choice((0, 0, 0, 1))
            rows.append((car_id, rng.choice((0.0,) * 8 + (0.001, 0.01)), 0.0, micros))
    rows = [(ping_id, *row) for ping_id, row in enumerate(rng.sample(rows, len(rows)))]
    candidate_links = sorted(
        (abs(gap - 2 * SECOND), src_ping[0], dst_ping[0])
        for src_ping in rows
        for dst_ping in rows
        if src_ping[1] == dst_ping[1]
        and 0 < (gap := dst_ping[4] - src_ping[4]) <= 30 * SECOND
        if great_circle_km(*src_ping[2:4], *dst_ping[2:4]) * 3600 * SECOND <= 300 * gap
    )
    chains, linked_srcs, linked_dsts = (
        {row[0]: frozenset(row[:1]) for row in rows},
        set(),
        set(),
    )
    for _, src, dst in candidate_links:
        if src not in linked_srcs and dst not in linked_dsts:
            linked_srcs.add(src)
            linked_dsts.add(dst)
            chains |= dict.fromkeys(
                chains[src] | chains[dst], chains[src] | chains[dst]
            )
    actual_rows = untangle.with_vehicle_id(
        frame(shuffling_spark, rows, POINTS_SCHEMA), 30 * SECOND
    ).collect()
    assert len(actual_rows) == len(rows) and all(
        row.vehicle in chains[row.ping_id] for row in actual_rows
    )
    assert len({row.vehicle for row in actual_rows}) == len(set(chains.values()))
