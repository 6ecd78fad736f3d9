"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries expect one view per table. Column lists and length limits are hardcoded rather than
derived from the model, so that an error in the model shows up as a result mismatch.
"""

RANK_COLUMNS = (
    "kingdom_name, phylum_division_name, class_name, order_name, family_name, genus_name, "
    "species_name"
)
TAXON_COLUMNS = f"taxon_id, {RANK_COLUMNS}, scientific_name"
SITE_COLUMNS = "site_id, latitude, longitude, site_description"
VISIT_COLUMNS = "gathering_date, gathering_responsible, site_id"
GATHERING_KEY = "gathering_date, gathering_responsible_id, site_id"
SPECIMEN_COLUMNS = (
    "specimen_id, specimen_description, specimen_cost, taxon_id, gathering_id"
)
RECORD_COLUMNS = (
    f"specimen_id, specimen_description, specimen_cost, {TAXON_COLUMNS}, gathering_date, "
    f"gathering_responsible, {SITE_COLUMNS}"
)
TABLE_COLUMNS = {
    "taxon": TAXON_COLUMNS,
    "gathering_responsible": "gathering_responsible_id, name",
    "site": SITE_COLUMNS,
    "gathering": f"gathering_id, {GATHERING_KEY}",
    "specimen": SPECIMEN_COLUMNS,
}


def expand_template(template: str, names: str, separator: str = ", ") -> str:
    """Repeat ``template`` with ``@`` replaced by each of the comma-separated ``names``."""
    return separator.join(template.replace("@", name) for name in names.split(", "))


def expand_union_all(template: str, names: str) -> str:
    return expand_template(f"({template})", names, " UNION ALL ")


def exceeds_length_sql(max_length: int, columns: str) -> str:
    return (
        "("
        + expand_template(
            f"coalesce(length(rtrim(@, ' ')) > {max_length}, false)", columns, " OR "
        )
        + ")"
    )


def parse_number_sql(column: str, data_type: str = "DOUBLE") -> str:
    is_valid_number = (
        rf"regexp_full_match({column}, ' *-?[0-9]{{1,12}}(\.[0-9]{{1,6}})? *')"
    )
    return (
        f"CASE WHEN {is_valid_number} THEN TRY_CAST(trim({column}) AS {data_type}) END"
    )


def last_id(table: str, prefix: str = "") -> str:
    return f"(SELECT coalesce(max({table}_id), 0) FROM {prefix}{table})"


def catalogue(prefix: str = "") -> str:
    """Build a subquery joining the five tables with the given ``prefix`` into one row per specimen."""
    return f"""(
        SELECT *, name AS gathering_responsible
        FROM {prefix}specimen
        JOIN {prefix}taxon USING (taxon_id)
        JOIN {prefix}gathering USING (gathering_id)
        JOIN {prefix}gathering_responsible USING (gathering_responsible_id)
        JOIN {prefix}site USING (site_id))"""


ALL_TABLES = ", ".join(TABLE_COLUMNS)

IS_COMPLETE = expand_template(
    "@ IS NOT NULL",
    "specimen_id, taxon_id, specimen_cost, gathering_date, gathering_responsible, latitude, "
    "longitude, site_description",
    " AND ",
)
RECORD_ORDER = expand_template("@ NULLS LAST", RECORD_COLUMNS)

TAXON_EXCEEDS_LENGTH = f"({exceeds_length_sql(50, RANK_COLUMNS)} OR {exceeds_length_sql(250, 'scientific_name')})"
SITE_EXCEEDS_LENGTH = exceeds_length_sql(250, "latitude, longitude")
RECORD_EXCEEDS_LENGTH = (
    f"({TAXON_EXCEEDS_LENGTH} OR {SITE_EXCEEDS_LENGTH} "
    f"OR {exceeds_length_sql(250, 'specimen_cost, gathering_responsible')})"
)


def clean_staging_sql(
    source: str = "specimen_staging", key: str = "specimen_id"
) -> str:
    return f"""(
        SELECT * FROM {source} WHERE {IS_COMPLETE}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {RECORD_ORDER}) = 1)"""


def stored_visits_sql(prefix: str = "") -> str:
    return f"""(
        SELECT gathering_id, gathering_date, name AS gathering_responsible, site_id
        FROM {prefix}gathering
        JOIN {prefix}gathering_responsible USING (gathering_responsible_id))"""


def gathering_requests_sql(op: str) -> str:
    return f"""(
        SELECT * REPLACE (CAST(gathering_date AS DATE) AS gathering_date)
        FROM gathering_requests WHERE op = '{op}')"""


CLEAN_STAGING = clean_staging_sql()
STORED_VISITS = stored_visits_sql()

INSERT_CTES = f"""
    accepted AS (SELECT * FROM judged WHERE reason IS NULL),
    new_taxon AS (
        FROM old_taxon
        UNION ALL SELECT DISTINCT {TAXON_COLUMNS} FROM accepted ANTI JOIN old_taxon USING (taxon_id)),
    new_site AS (
        FROM old_site
        UNION ALL SELECT DISTINCT {SITE_COLUMNS} FROM accepted ANTI JOIN old_site USING (site_id)),
    new_gathering_responsible AS (
        FROM old_gathering_responsible
        UNION ALL
        SELECT {last_id("gathering_responsible", "old_")} + row_number() OVER (ORDER BY name), name
        FROM (SELECT gathering_responsible AS name FROM accepted
              EXCEPT SELECT name FROM old_gathering_responsible)),
    placed AS (FROM accepted JOIN new_gathering_responsible ON name = gathering_responsible),
    new_gathering AS (
        FROM old_gathering
        UNION ALL
        SELECT {last_id("gathering", "old_")} + row_number() OVER (ORDER BY {GATHERING_KEY}), *
        FROM (SELECT {GATHERING_KEY} FROM placed EXCEPT SELECT {GATHERING_KEY} FROM old_gathering)),
    new_specimen AS (
        FROM old_specimen
        UNION ALL
        SELECT {SPECIMEN_COLUMNS}
        FROM placed JOIN new_gathering USING ({GATHERING_KEY})
        ANTI JOIN old_specimen USING (specimen_id))"""


def load(source: str = CLEAN_STAGING, from_empty: bool = False, **stored: str) -> str:
    """Build a WITH clause that loads the records in ``source``.

    The ``old_*`` and ``new_*`` CTEs hold the tables before and after the load. ``judged`` holds
    each record with its rejection ``reason``, if any. ``stored`` maps table names to relations to
    read in their place.
    """
    old_table_ctes = ", ".join(
        f"old_{name} AS (FROM {stored.get(name, name)} WHERE {not from_empty})"
        for name in TABLE_COLUMNS
    )
    return f"""
    WITH {old_table_ctes},
    screened AS (
        SELECT {RECORD_COLUMNS}, CASE
            WHEN site_id IS NULL THEN 'null_site'
            WHEN {RECORD_EXCEEDS_LENGTH} THEN 'overlong'
            WHEN collectors > 1 THEN 'ambiguous_collector'
            WHEN gatherings > 1 THEN 'ambiguous_gathering' END AS fault
        FROM {source}
        LEFT JOIN (SELECT name AS gathering_responsible, count(*) AS collectors
                   FROM old_gathering_responsible GROUP BY ALL) USING (gathering_responsible)
        LEFT JOIN (SELECT {VISIT_COLUMNS}, count(*) AS gatherings
                   FROM {stored_visits_sql("old_")} GROUP BY ALL) USING ({VISIT_COLUMNS})),
    sound AS (FROM screened WHERE fault IS NULL),
    judged AS (
        SELECT *, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN taxon_id IN (
                SELECT taxon_id FROM sound ANTI JOIN old_taxon USING (taxon_id)
                GROUP BY taxon_id HAVING count(DISTINCT ({TAXON_COLUMNS})) > 1) THEN 'taxon_conflict'
            WHEN site_id IN (
                SELECT site_id FROM sound ANTI JOIN old_site USING (site_id)
                GROUP BY site_id HAVING count(DISTINCT ({SITE_COLUMNS})) > 1) THEN 'site_conflict'
            END AS reason
        FROM screened),
    {INSERT_CTES}"""
