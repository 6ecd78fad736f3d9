"""DuckDB reference queries for the jobs in ``refresh``."""

from accessio.jobs.common_sql import (
    CLEAN_STAGING,
    GATHERING_KEY,
    SITE_COLUMNS,
    SITE_EXCEEDS_LENGTH,
    SPECIMEN_COLUMNS,
    STORED_VISITS,
    TAXON_COLUMNS,
    TAXON_EXCEEDS_LENGTH,
    VISIT_COLUMNS,
    clean_staging_sql,
    expand_template,
    last_id,
    exceeds_length_sql,
)


def _refresh_table_sql(table: str, columns: str, exceeds_length: str) -> str:
    return f"""
    SELECT *, false AS is_new FROM {table}
    UNION ALL
    SELECT *, true
    FROM (SELECT DISTINCT {columns} FROM {CLEAN_STAGING} WHERE {table}_id IS NOT NULL AND NOT {exceeds_length})
    ANTI JOIN {table} USING ({table}_id)
    QUALIFY count(*) OVER (PARTITION BY {table}_id) = 1"""


REFRESHED_TAXA = _refresh_table_sql("taxon", TAXON_COLUMNS, TAXON_EXCEEDS_LENGTH)
REFRESHED_SITES = _refresh_table_sql("site", SITE_COLUMNS, SITE_EXCEEDS_LENGTH)

_SPELLINGS = f"""
    SELECT DISTINCT gathering_responsible AS spelling FROM {CLEAN_STAGING}
    WHERE NOT {exceeds_length_sql(250, "gathering_responsible")}"""
_NEXT_COLLECTOR_ID = (
    f"{last_id('gathering_responsible')} + row_number() OVER (ORDER BY name)"
)

ADDED_COLLECTORS = f"""
    SELECT name, {_NEXT_COLLECTOR_ID} AS gathering_responsible_id
    FROM ({_SPELLINGS} EXCEPT SELECT name FROM gathering_responsible) unstored(name)"""

COLLECTORS_BY_SPELLING = f"""
    WITH spellings AS (SELECT spelling, lower(rtrim(spelling, ' ')) AS form FROM ({_SPELLINGS})),
    known AS (
        SELECT lower(rtrim(name, ' ')) AS form, name, gathering_responsible_id, false AS is_new
        FROM gathering_responsible
        QUALIFY row_number() OVER (PARTITION BY form ORDER BY gathering_responsible_id) = 1),
    unknown AS (
        SELECT form, min(spelling) AS name FROM spellings ANTI JOIN known USING (form)
        GROUP BY form)
    SELECT spelling, name, gathering_responsible_id, is_new
    FROM spellings
    JOIN (FROM known UNION ALL SELECT *, {_NEXT_COLLECTOR_ID}, true FROM unknown) USING (form)"""

ADDED_GATHERINGS = f"""
    SELECT {last_id("gathering")} + row_number() OVER (ORDER BY {GATHERING_KEY}) AS gathering_id, *
    FROM (SELECT {GATHERING_KEY}
          FROM {CLEAN_STAGING} record
          JOIN gathering_responsible collector ON collector.name = record.gathering_responsible
          SEMI JOIN site USING (site_id)
          EXCEPT SELECT {GATHERING_KEY} FROM gathering)"""

ADDED_SPECIMENS = f"""
    WITH collectors AS (FROM gathering_responsible QUALIFY count(*) OVER (PARTITION BY name) = 1),
    visits AS (FROM {STORED_VISITS} QUALIFY count(*) OVER (PARTITION BY {VISIT_COLUMNS}) = 1)
    SELECT {SPECIMEN_COLUMNS}
    FROM {CLEAN_STAGING} JOIN visits USING ({VISIT_COLUMNS})
    SEMI JOIN collectors ON name = gathering_responsible
    SEMI JOIN taxon USING (taxon_id)
    ANTI JOIN specimen USING (specimen_id)
    WHERE NOT {exceeds_length_sql(250, "specimen_cost")}"""


def _seeding_outcomes_sql(table: str, columns: str, exceeds_length: str) -> str:
    return f"""(
    WITH offered AS (
        SELECT DISTINCT batch_no, true AS is_offer, {columns}
        FROM {clean_staging_sql(key="specimen_id, batch_no")}),
    offers AS (
        SELECT batch_no, count(is_offer) AS rows_offered,
               count(DISTINCT {table}_id) < count(is_offer) OR bool_or({exceeds_length}) AS bad
        FROM (SELECT DISTINCT batch_no FROM specimen_staging) LEFT JOIN offered USING (batch_no)
        GROUP BY batch_no),
    seed AS (
        FROM offered
        WHERE batch_no = (SELECT min(batch_no) FROM offers WHERE rows_offered > 0 AND NOT bad))
    SELECT batch_no, '{table}' AS table_name,
           CASE WHEN batch_no > (SELECT min(batch_no) FROM seed) THEN 'skipped'
                WHEN bad THEN 'failed' ELSE 'loaded' END AS status,
           rows_offered,
           (SELECT count(*) FROM seed WHERE seed.batch_no <= offers.batch_no) AS rows_after,
           (SELECT count(DISTINCT offered.{table}_id)
            FROM offered ANTI JOIN seed
              ON seed.{table}_id = offered.{table}_id AND seed.batch_no <= offered.batch_no
            WHERE offered.batch_no = offers.batch_no) AS ids_missed
    FROM offers)"""


SEEDING_OUTCOMES = f"""
    {_seeding_outcomes_sql("taxon", TAXON_COLUMNS, TAXON_EXCEEDS_LENGTH)} UNION ALL {_seeding_outcomes_sql("site", SITE_COLUMNS, SITE_EXCEEDS_LENGTH)}"""

MERGED_SITES = f"""
    WITH winners AS (
        SELECT {SITE_COLUMNS}
        FROM specimen_staging
        WHERE {expand_template("@ IS NOT NULL", SITE_COLUMNS, " AND ")} AND NOT {SITE_EXCEEDS_LENGTH}
        GROUP BY {SITE_COLUMNS}, batch_no
        QUALIFY row_number() OVER (
            PARTITION BY site_id ORDER BY batch_no DESC, count(*) DESC, {SITE_COLUMNS}) = 1),
    changes AS (FROM winners EXCEPT FROM site)
    SELECT *, if(site_id IN (SELECT site_id FROM site), 'updated', 'inserted') AS outcome
    FROM changes
    UNION ALL SELECT *, 'unchanged' FROM site ANTI JOIN changes USING (site_id)"""
