import random
import re
import unicodedata
from itertools import combinations

from accessio.jobs.checks_sql import SITE_COORDINATES
from accessio.jobs.matching import (
    cluster_collector_names,
    cluster_nearby_sites,
    link_collector_identities,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.pairwise import (
    connected_components,
    great_circle_metres,
    is_one_edit,
)
from tests.support.rows import read_rows


def normalize_name(name):
    unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name))
    return re.sub(" +", " ", unaccented.lower()).strip(" ")


def test_name_clusters_match_brute_force(
    spark, on_each, collection, larger_dir, empty_dir
):
    rng = random.Random(7)
    # Use a tiny alphabet so many synthetic names are one edit apart or empty once normalized.
    names = [
        "".join(rng.choices("abÁ🌿 \u0301", k=rng.randrange(12))) for _ in range(250)
    ]
    collectors = [
        {"gathering_responsible_id": -n, "name": name} for n, name in enumerate(names)
    ]

    def check(data_dir):
        rows = read_rows(data_dir, "gathering_responsible")
        normalized = {
            row["gathering_responsible_id"]: normalize_name(row["name"]) for row in rows
        }
        pairs = combinations(filter(normalized.get, normalized), 2)
        edges = [(a, b) for a, b in pairs if is_one_edit(normalized[a], normalized[b])]
        assert_same_rows(
            cluster_collector_names(spark, data_dir),
            connected_components(normalized, edges),
        )

    on_each(check, collection(gathering_responsible=collectors), larger_dir, empty_dir)


def test_site_clusters_match_brute_force(
    spark, on_each, collection, larger_dir, empty_dir
):
    uniform = random.Random(8).uniform
    points = [(uniform(89.99, 90), uniform(-180, 180)) for _ in range(120)]
    points += [
        (uniform(0, 0.01), (uniform(-0.004, 0.004) % 360) - 180) for _ in range(120)
    ]
    points += [(-90, 0), (-90, 180), (5, 180), (5, -180), (0, 0), (0, 0.0001)]
    # Dense clusters separated by gaps just under or just over the distance threshold.
    for step in range(12):
        lat, lon = 10 + step * 0.00075, 20 + step * 0.00075
        points += [
            (lat + uniform(0, 0.00012), lon + uniform(0, 0.00012)) for _ in range(70)
        ]
    sites = [
        {"site_id": n, "latitude": f"{lat:.6f}", "longitude": f"{lon:.6f}"}
        for n, (lat, lon) in enumerate(points)
    ]

    def check(data_dir):
        rows = run_sql(
            f"{SITE_COORDINATES} WHERE status = 'located'", data_dir
        ).to_pylist()
        coords = {
            row["site_id"]: (row["latitude_deg"], row["longitude_deg"]) for row in rows
        }
        edges = [
            (a, b)
            for a, b in combinations(coords, 2)
            if great_circle_metres(coords[a], coords[b]) <= 100
        ]
        assert_same_rows(
            cluster_nearby_sites(spark, data_dir), connected_components(coords, edges)
        )

    on_each(check, collection(site=sites), larger_dir, empty_dir)


def test_every_staged_or_stored_name_resolves_to_one_person(
    spark, on_each, awkward_dirs, empty_dir
):
    def check(data_dir):
        stored = {row["name"] for row in read_rows(data_dir, "gathering_responsible")}
        staged = {
            row["gathering_responsible"]
            for row in read_rows(data_dir, "specimen_staging")
        }
        names = (stored | staged) - {None}
        linked = link_collector_identities(spark, data_dir).collect()
        assert_same_rows(
            [(row.name, row.is_stored) for row in linked],
            [(n, n in stored) for n in names],
        )
        preferred = {row.name for row in linked if row.relation == "preferred"}
        assert {row.person for row in linked} == preferred
        people_with_id = {row.person for row in linked if row.collector_id is not None}
        assert people_with_id == {row.person for row in linked if row.is_stored}

    on_each(check, awkward_dirs[0], empty_dir)
