"""DuckDB SQL reference queries for the jobs in ``loads``."""

from accessio.jobs.common_sql import (
    ALL_TABLES,
    CLEAN_STAGING,
    RECORD_COLUMNS,
    SITE_COLUMNS,
    TABLE_COLUMNS,
    TAXON_COLUMNS,
    VISIT_COLUMNS,
    catalogue,
    expand_template,
    load,
    stored_visits_sql,
    expand_union_all,
)

INITIAL_CATALOGUE = f"""
    {load(from_empty=True)}
    SELECT {RECORD_COLUMNS}, gathering_responsible_id, gathering_id FROM {catalogue("new_")}"""

_UPDATED_CATALOGUE_SELECT = f"""
    SELECT {RECORD_COLUMNS}, gathering_id, specimen_id NOT IN (SELECT specimen_id FROM specimen) AS is_new
    FROM {catalogue("new_")}"""

UPDATED_CATALOGUE = f"{load()} {_UPDATED_CATALOGUE_SELECT}"

_CANONICAL_NAME_RECORDS = f"""(
    SELECT record.* REPLACE (
        coalesce(name, min(record.gathering_responsible) OVER (PARTITION BY form))
        AS gathering_responsible)
    FROM (SELECT *, lower(rtrim(gathering_responsible, ' ')) AS form FROM {CLEAN_STAGING}) record
    LEFT JOIN (SELECT lower(rtrim(name, ' ')), arg_min(name, gathering_responsible_id)
               FROM gathering_responsible GROUP BY ALL) known(form, name) USING (form))"""

_CANONICAL_COLLECTOR_IDS = """(
    SELECT *, min(gathering_responsible_id) OVER (PARTITION BY lower(rtrim(name, ' '))) AS lowest
    FROM gathering_responsible)"""

_MERGED_TABLES = {
    "gathering_responsible": f"""(
        SELECT * EXCLUDE lowest FROM {_CANONICAL_COLLECTOR_IDS} WHERE gathering_responsible_id = lowest)""",
    "gathering": f"""(
        SELECT gathering.* REPLACE (lowest AS gathering_responsible_id)
        FROM gathering JOIN {_CANONICAL_COLLECTOR_IDS} USING (gathering_responsible_id))""",
}

UPDATED_CATALOGUE_IGNORING_CASE = f"""
    {load(_CANONICAL_NAME_RECORDS, **_MERGED_TABLES)}
    SELECT grown.* REPLACE (
        coalesce(stored.gathering_responsible, grown.gathering_responsible)
        AS gathering_responsible)
    FROM ({_UPDATED_CATALOGUE_SELECT}) grown LEFT JOIN {stored_visits_sql()} stored USING (gathering_id)"""


def _majority_vote_sql(records: str, table: str, columns: str) -> str:
    corrected_columns = expand_template(
        "if(won AND fault IS NULL, winner.@, records.@) AS @", columns
    )
    return f"""(
    WITH records AS {records}
    SELECT records.* REPLACE ({corrected_columns})
    FROM records
    LEFT JOIN (SELECT {columns}, 2 * count(*) > sum(count(*)) OVER (PARTITION BY {table}_id) AS won
               FROM records ANTI JOIN {table} USING ({table}_id) WHERE fault IS NULL
               GROUP BY {columns} QUALIFY won) winner USING ({table}_id))"""


_MAJORITY_RECORDS = _majority_vote_sql(
    _majority_vote_sql(f"({load()} FROM screened)", "taxon", TAXON_COLUMNS),
    "site",
    SITE_COLUMNS,
)

UPDATED_CATALOGUE_BY_MAJORITY = f"{load(_MAJORITY_RECORDS)} {_UPDATED_CATALOGUE_SELECT}"

_TABLE_SIZE_TEMPLATE = """
    SELECT '@' AS table_name, (SELECT count(*) FROM @) AS stored, count(*) AS loaded,
           min(@_id) AS lowest_id, max(@_id) AS highest_id
    FROM new_@"""

REPEATED_LOAD_TABLE_SIZES = f"""
    {load()}, sizes AS ({expand_union_all(_TABLE_SIZE_TEMPLATE, ALL_TABLES)})
    SELECT 1 AS run_no, table_name, stored AS rows_before, loaded - stored AS rows_added,
           loaded AS rows_after, highest_id
    FROM sizes
    UNION ALL SELECT 2, table_name, loaded, 0, loaded, highest_id FROM sizes"""

_TABLE_SCHEMA_VALUES = ", ".join(
    f"('{name}', '{columns.replace(' ', '')}')"
    for name, columns in TABLE_COLUMNS.items()
)

REBUILD_TABLE_SIZES = f"""
    {load(from_empty=True)}, sizes AS ({expand_union_all(_TABLE_SIZE_TEMPLATE, ALL_TABLES)})
    SELECT table_name, column_names, stored AS rows_before, CAST(0 AS BIGINT) AS rows_rebuilt,
           loaded AS rows_loaded, lowest_id, highest_id
    FROM sizes JOIN (VALUES {_TABLE_SCHEMA_VALUES}) layouts(table_name, column_names) USING (table_name)"""

VISITS_AFTER_LOAD = f"""
    {load()}
    SELECT {VISIT_COLUMNS}, count(DISTINCT gathering_id) AS gatherings, count(specimen_id) AS specimens
    FROM {stored_visits_sql("new_")} LEFT JOIN new_specimen USING (gathering_id)
    GROUP BY ALL"""

REJECTED_RECORDS = f"""
    {load()}
    SELECT specimen_id, taxon_id, site_id, reason FROM judged WHERE reason IS NOT NULL"""

ORDER_LINES_WITH_OFFERS = """
    WITH kept AS (
        SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity
        FROM lineitem
        WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
          AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY l_orderkey, l_linenumber
            ORDER BY l_partkey, l_suppkey, l_quantity NULLS LAST) = 1)
    SELECT *, dense_rank() OVER (ORDER BY l_partkey, l_suppkey) AS offer_id
    FROM kept
    WHERE l_orderkey IN (SELECT o_orderkey FROM orders)
      AND l_partkey IN (SELECT p_partkey FROM part)
      AND l_suppkey IN (SELECT s_suppkey FROM supplier)"""
