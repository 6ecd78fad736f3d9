"""DuckDB reference queries for the jobs in ``checks``."""

from itertools import pairwise

from accessio.jobs.common_sql import (
    GATHERING_KEY,
    IS_COMPLETE,
    RANK_COLUMNS,
    SITE_COLUMNS,
    SITE_EXCEEDS_LENGTH,
    TAXON_COLUMNS,
    TAXON_EXCEEDS_LENGTH,
    expand_template,
    gathering_requests_sql,
    exceeds_length_sql,
    parse_number_sql,
    expand_union_all,
)


def _length_violations_sql(max_length: int, columns: str) -> str:
    template = f"""
        SELECT specimen_id, batch_no, '@' AS column_name, {max_length} AS max_length,
               CAST(length(rtrim(@, ' ')) AS INT) AS actual_length
        FROM specimen_staging WHERE actual_length > max_length"""
    return expand_union_all(template, columns)


LENGTH_VIOLATIONS = f"""
    {_length_violations_sql(50, RANK_COLUMNS)} UNION ALL
    {_length_violations_sql(250, "scientific_name, specimen_cost, gathering_responsible, latitude, longitude")}
"""


def _null_arguments_sql(request_table: str, columns: str) -> str:
    template = f"SELECT '{request_table}', request_seq, '@' FROM {request_table} WHERE op = 'insert' AND @ IS NULL"
    return expand_union_all(template, columns)


_STAGED_NULLS = expand_union_all(
    """SELECT 'specimen_staging' AS source_table, specimen_id AS row_ref, '@' AS column_name
       FROM specimen_staging WHERE @ IS NULL""",
    f"specimen_id, taxon_id, gathering_date, gathering_responsible, {SITE_COLUMNS}",
)

NOT_NULL_VIOLATIONS = f"""
    {_STAGED_NULLS}
    UNION ALL {_null_arguments_sql("specimen_requests", "specimen_id, taxon_id, gathering_id")}
    UNION ALL {_null_arguments_sql("taxon_requests", "taxon_id")}
    UNION ALL {_null_arguments_sql("gathering_requests", GATHERING_KEY)}"""


def _id_conflicts_sql(table: str, columns: str) -> str:
    return f"""
    SELECT '{table}' AS entity, {table}_id AS entity_id,
           count(*) FILTER (staged) AS staged_rows,
           count(DISTINCT ({columns})) FILTER (staged) AS staged_versions,
           bool_or(NOT staged) AS is_stored, count(DISTINCT ({columns})) AS all_versions
    FROM (SELECT {columns}, true AS staged FROM specimen_staging WHERE {IS_COMPLETE}
          UNION ALL SELECT *, false FROM {table})
    WHERE {table}_id IS NOT NULL GROUP BY {table}_id HAVING all_versions > 1"""


CONFLICTING_IDS = f"{_id_conflicts_sql('taxon', TAXON_COLUMNS)} UNION ALL {_id_conflicts_sql('site', SITE_COLUMNS)}"


def _missing_parents_sql(request_table: str, parent_tables: str) -> str:
    template = f"""
        SELECT '@' AS parent_table, @_id AS missing_id, count(*) AS calls,
               min(request_seq) AS first_request_seq
        FROM {request_table} ANTI JOIN @ USING (@_id)
        WHERE op = 'insert' AND @_id IS NOT NULL GROUP BY @_id"""
    return expand_union_all(template, parent_tables)


MISSING_PARENTS = f"""
    {_missing_parents_sql("specimen_requests", "taxon, gathering")}
    UNION ALL {_missing_parents_sql("gathering_requests", "gathering_responsible, site")}"""

_REFERENCED_PARENT_TEMPLATE = """
    SELECT '@' AS parent_table, @_id AS parent_id, calls, count(*) AS specimens,
           min(specimen_id) AS first_specimen_id
    FROM targeted_@ JOIN specimen USING (@_id) GROUP BY @_id, calls"""

REFERENCED_DELETE_TARGETS = f"""
    WITH targeted_taxon AS (
        SELECT taxon_id, count(*) AS calls FROM taxon_requests WHERE op = 'delete' GROUP BY ALL),
    targeted_gathering AS (
        SELECT gathering_id, count(*) AS calls
        FROM {gathering_requests_sql("delete")} JOIN gathering USING (gathering_date, site_id)
        GROUP BY ALL)
    {expand_union_all(_REFERENCED_PARENT_TEMPLATE, "taxon, gathering")}"""


def _constraint_audit_sql(
    table: str,
    not_null_columns: str,
    exceeds_length: str,
    parent_tables: str,
    natural_key: str,
) -> str:
    is_orphan = expand_template(
        "@_id NOT IN (SELECT @_id FROM @ WHERE @_id IS NOT NULL)", parent_tables, " OR "
    )
    is_duplicate = f"count(*) OVER (PARTITION BY {natural_key}) > 1"
    return f"""(
    WITH marked AS (
        SELECT {expand_template("@ IS NULL", not_null_columns, " OR ")} AS not_null,
               count({table}_id) OVER (PARTITION BY {table}_id) > 1 AS primary_key,
               {exceeds_length or "false"} AS length,
               {is_orphan if parent_tables else "false"} AS foreign_key,
               {is_duplicate if natural_key else "false"} AS natural_key
        FROM {table})
    SELECT '{table}' AS table_name, * FROM ({_RULE_COUNTS}))"""


_RULE_COUNTS = expand_union_all(
    "SELECT '@' AS rule, count(*) AS rows_checked, count(*) FILTER (@) AS bad_rows FROM marked",
    "not_null, primary_key, length, foreign_key, natural_key",
)

CONSTRAINT_VIOLATION_COUNTS = " UNION ALL ".join(
    [
        _constraint_audit_sql("taxon", "taxon_id", TAXON_EXCEEDS_LENGTH, "", ""),
        _constraint_audit_sql("site", SITE_COLUMNS, SITE_EXCEEDS_LENGTH, "", ""),
        _constraint_audit_sql(
            "gathering_responsible",
            "gathering_responsible_id, name",
            exceeds_length_sql(250, "name"),
            "",
            "name",
        ),
        _constraint_audit_sql(
            "gathering",
            f"gathering_id, {GATHERING_KEY}",
            "",
            "gathering_responsible, site",
            GATHERING_KEY,
        ),
        _constraint_audit_sql(
            "specimen",
            "specimen_id, taxon_id, gathering_id",
            exceeds_length_sql(250, "specimen_cost"),
            "taxon, gathering",
            "",
        ),
    ]
)

SITE_COORDINATES = f"""
    SELECT site_id, {parse_number_sql("latitude")} AS latitude_deg,
           {parse_number_sql("longitude")} AS longitude_deg,
           CASE WHEN latitude_deg IS NULL OR longitude_deg IS NULL THEN 'unreadable'
                WHEN abs(latitude_deg) > 90 OR abs(longitude_deg) > 180 THEN 'out_of_range'
                WHEN latitude_deg = 0 AND longitude_deg = 0 THEN 'placeholder'
                ELSE 'located' END AS status
    FROM site"""

IMPLAUSIBLE_TRAVEL_DAYS = f"""
    WITH visits AS (
        SELECT *, radians(latitude_deg) AS north, radians(longitude_deg) AS east
        FROM gathering JOIN ({SITE_COORDINATES}) USING (site_id) WHERE status = 'located'),
    journeys AS (
        SELECT gathering_responsible_id, gathering_date, a.site_id,
               2 * 6371 * asin(least(1, sqrt(sin((a.north - b.north) / 2) ** 2
                   + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) AS km
        FROM visits a JOIN visits b USING (gathering_responsible_id, gathering_date))
    SELECT gathering_responsible_id, gathering_date, count(DISTINCT site_id) AS sites,
           round(max(km), 3) AS extent_km
    FROM journeys GROUP BY ALL HAVING max(km) > 250"""

_RANK_PARENT_PAIRS = " UNION ALL ".join(
    f"SELECT '{rank}' AS rank_column, {rank} AS name, {parent_rank} AS parent_name FROM taxon"
    for parent_rank, rank in pairwise(RANK_COLUMNS.split(", ")[:-1])
)

TAXONOMY_CONFLICTS = f"""
    SELECT rank_column, name, parent_name, count(*) AS taxa,
           count(*) OVER (PARTITION BY rank_column, name) AS parents
    FROM ({_RANK_PARENT_PAIRS}) WHERE name IS NOT NULL AND parent_name IS NOT NULL
    GROUP BY rank_column, name, parent_name QUALIFY parents > 1"""
