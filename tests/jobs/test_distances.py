"""Compare the geospatial checks with brute-force pairwise great-circle distances."""

import random
from collections import Counter
from itertools import combinations

import pytest

from accessio.jobs.checks import check_collector_travel, check_range_outliers
from tests.support.pairwise import great_circle_metres
from tests.support.rows import record

RNG = random.Random(8)


def random_points(count, lat, lon, spread):
    return [
        (
            round(min(lat + RNG.uniform(-spread, spread), 90), 6),
            round((lon + RNG.uniform(-spread, spread) + 180) % 360 - 180, 6),
        )
        for _ in range(count)
    ]


POINT_GROUPS = [
    # Just over and just under 250 km.
    [(10, 20), (12.2484, 20)],
    [(10, 20), (12.2482, 20)],
    # All pairs are within 250 km, but the bounding box diagonal is longer than that.
    [(44.05, 45), (45.95, 45), (45, 43.7), (45, 46.3)],
    [(5, 5)],
    [(5, 5), (5, 5), (5.000001, 5), (-5, -175)],
    [(90, 0), (90, 120), *random_points(20, 89.5, 0, 0.4)],
    random_points(65, 0, 180, 0.85),
    [
        *random_points(500, 10, -84, 0.5),
        *[(9.9, -84.1)] * 40,
        *random_points(30, -20, 100, 60),
    ],
]


@pytest.fixture
def data_dir(collection):
    """Write each point group as one collector-day and taxon, plus an unlocated site at (0, 0)."""
    sites = [
        (group, *point)
        for group, points in enumerate(POINT_GROUPS)
        for point in (*points, (0, 0))
    ]
    id_columns = ("site_id", "gathering_id", "specimen_id")
    rows = [
        record(
            latitude=f"{lat:.6f}",
            longitude=f"{lon:.6f}",
            **dict.fromkeys(id_columns, n),
        )
        | {"taxon_id": group, "gathering_responsible_id": group}
        for n, (group, lat, lon) in enumerate(sites)
    ]
    return collection(site=rows, gathering=rows, specimen=rows)


def distance_km(a, b):
    return great_circle_metres(a, b) / 1000


def test_travel_check_flags_exactly_the_days_over_distance_limit(
    spark, data_dir, at_both_sizes
):
    extents = [
        max((distance_km(*pair) for pair in combinations(points, 2)), default=0)
        for points in POINT_GROUPS
    ]
    actual = {
        row[0]: (row.sites, row.extent_km)
        for row in check_collector_travel(spark, data_dir).collect()
    }
    assert actual == {
        group: (len(POINT_GROUPS[group]), pytest.approx(extent, abs=0.001))
        for group, extent in enumerate(extents)
        if extent > 250
    }
    assert actual.keys() & {0, 1, 2, 3} == {0}


def test_range_outliers_use_nearest_neighbour_distance(spark, data_dir, at_both_sizes):
    nearest = [
        min(
            (distance_km(point, other) for other in points[:i] + points[i + 1 :]),
            default=None,
        )
        for points in POINT_GROUPS
        for i, point in enumerate(points)
    ]
    rows = sorted(
        check_range_outliers(spark, data_dir).collect(), key=lambda row: row.site_id
    )
    expected = [
        None if d is None else pytest.approx(d, abs=1e-5, rel=1e-7) for d in nearest
    ]
    assert [row.nearest_km for row in rows] == expected
    statuses = (
        "only_site" if d is None else "outlier" if d > 100 else "in_range"
        for d in nearest
    )
    assert Counter(row.status for row in rows) == Counter(statuses)


def test_range_outliers_are_empty_for_empty_input(spark, empty_dir):
    assert check_range_outliers(spark, empty_dir).collect() == []
