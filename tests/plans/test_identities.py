"""Entity resolution tests. All names and their deliberate misspellings are synthetic."""

import random
from datetime import timedelta

from accessio.plans.identities import link_identities
from tests.support.rows import BASE_DATE

SIGHTING_SCHEMA = "name string, gathering_date date, site_id bigint"


def make_site_visits(name, *sites):
    """Return one visit row per site, dated in a week unique to that site."""
    return [(name, BASE_DATE + timedelta(weeks=site), site) for site in sites]


def test_each_matching_rule_links_only_expected_names(spark):
    expected = {
        "Ana Mora Peña": ((1, 2, 3, 4, 5), "Ana Mora Peña", "preferred"),
        "MORA PENA, Ana": ((90,), "Ana Mora Peña", "same_words"),
        "Ana Mroa Peña": ((1, 6, 7, 8), "Ana Mora Peña", "typo"),
        "Ana Mora Peñas": ((91,), "Ana Mora Peña", "typo"),
        "Ada Mora Peña": ((11, 12, 13, 14), "Ada Mora Peña", "preferred"),
        "A. Mora Peña": ((11, 12, 1), "Ada Mora Peña", "initial"),
        "Luis Rey Soto": ((21, 22), "Luis Rey Soto", "preferred"),
        "L. Rey Sotto": ((92,), "Luis Rey Soto", "initial"),
        "Jorge Paz Vega": ((31,), "Jorge Paz Vega", "preferred"),
        "Julia Paz Vega": ((32,), "Julia Paz Vega", "preferred"),
        "J. Paz Vega": ((31, 32), "J. Paz Vega", "preferred"),
        "": ((1,), "", "preferred"),
        "?": ((1,), "?", "preferred"),
    }
    rows = [
        row
        for name, (sites, *_) in expected.items()
        for row in make_site_visits(name, *sites)
    ]
    rows += [(None, BASE_DATE, 1), ("?", None, None)]
    linked_rows = link_identities(
        spark.createDataFrame(rows * 2, SIGHTING_SCHEMA)
    ).collect()
    assert {
        row.name: (row.visits, row.person, row.relation) for row in linked_rows
    } == {
        name: (len(sites), *expected_link)
        for name, (sites, *expected_link) in expected.items()
    }


def test_shared_visits_link_names_of_any_length(spark):
    team_name = ", ".join(f"Member{n} Surname{n}" for n in range(40))
    sites_by_name = {
        "Ana Gil": (1, 2),
        "Ana Gll": (1,),
        "Ada Gil": (9,),
        "Eva Mora": (3, 4),
        "Eva Mor": (3,),
    }
    sites_by_name |= {team_name: (5, 6), f"{team_name}x": (5,)}
    rows = [
        row
        for name, sites in sites_by_name.items()
        for row in make_site_visits(name, *sites)
    ]
    linked_df = link_identities(spark.createDataFrame(rows, SIGHTING_SCHEMA)).filter(
        "name != person"
    )
    expected = {"Ana Gll": "Ana Gil", "Eva Mor": "Eva Mora", f"{team_name}x": team_name}
    assert {row.name: row.person for row in linked_df.collect()} == expected


def test_name_variants_resolve_to_canonical_names(spark):
    rng = random.Random(5)

    def make_name_part():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    surnames = [f"{make_name_part()} {make_name_part()}" for _ in range(60)]
    rows, ground_truth = [], {}
    for _ in range(200):
        given_name = make_name_part()
        surname = rng.choice(surnames)
        name = f"{given_name} {surname}"
        sites = rng.sample(range(3000), 8)
        typo_pos = rng.randrange(8, 19)
        variants = (
            f"{surname}, {given_name}",
            f"{given_name[0]}. {surname}",
            name[:typo_pos] + name[typo_pos + 1 :],
        )
        rows += make_site_visits(name, *sites)
        ground_truth[name] = name
        if (variant := rng.choice(variants)) not in ground_truth:
            rows += make_site_visits(variant, *rng.sample(sites, 2))
            ground_truth[variant] = name

    linked_rows = link_identities(
        spark.createDataFrame(rows, SIGHTING_SCHEMA)
    ).collect()
    assert len(linked_rows) == len(ground_truth)
    assert sum(
        row.person == ground_truth[row.name] for row in linked_rows
    ) >= 0.99 * len(ground_truth)
