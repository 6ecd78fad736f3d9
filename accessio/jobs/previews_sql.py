"""DuckDB SQL reference queries for the jobs in ``previews``."""

from accessio.jobs.common_sql import (
    ALL_TABLES,
    CLEAN_STAGING,
    GATHERING_KEY,
    IS_COMPLETE,
    RECORD_COLUMNS,
    RECORD_ORDER,
    STORED_VISITS,
    TAXON_COLUMNS,
    VISIT_COLUMNS,
    expand_template,
    last_id,
)
from accessio.jobs.exchange_sql import ID_COLUMNS, PARSED_LINES

STAGED_ROWS = "FROM specimen_staging"

STORED_ROWS = expand_template(
    "SELECT '@' AS table_name, * FROM @", ALL_TABLES, " UNION ALL BY NAME "
)

CONVERTED_IDS = f"""
    {PARSED_LINES}
    SELECT line_id, {ID_COLUMNS}, {expand_template("(raw_@ NOT NULL AND @ IS NULL)::INT", ID_COLUMNS, " + ")} AS failures
    FROM typed"""

CONVERTED_DATES = f"""
    {PARSED_LINES}
    SELECT line_id, gathering_date, raw_gathering_date NOT NULL AND gathering_date IS NULL AS failed
    FROM typed"""

COMPLETE_RECORDS = f"FROM specimen_staging WHERE {IS_COMPLETE}"

STAGED_COLLECTORS = (
    "SELECT specimen_id, gathering_responsible AS name FROM specimen_staging"
)

CANDIDATE_TAXA = f"SELECT DISTINCT {TAXON_COLUMNS} FROM {CLEAN_STAGING}"

LATEST_RECORDS = f"""
    {COMPLETE_RECORDS}
    QUALIFY row_number() OVER (
        PARTITION BY specimen_id
        ORDER BY batch_no DESC, entered_at DESC NULLS LAST, {RECORD_ORDER}) = 1"""

NUMBERED_GATHERINGS = f"""
    SELECT *, row_number() OVER (PARTITION BY {GATHERING_KEY} ORDER BY gathering_id) AS copy_no
    FROM gathering"""

NEXT_COLLECTOR_IDS = f"""
    SELECT name, {last_id("gathering_responsible")} + row_number() OVER (ORDER BY name)
           AS gathering_responsible_id
    FROM (SELECT name FROM ({STAGED_COLLECTORS}) WHERE name IS NOT NULL
          EXCEPT SELECT name FROM gathering_responsible)"""

MATCHED_COLLECTORS = f"""
    SELECT specimen_id, record.gathering_responsible,
           min(gathering_responsible_id) AS gathering_responsible_id
    FROM {CLEAN_STAGING} record
    JOIN gathering_responsible collector ON collector.name = record.gathering_responsible
    GROUP BY ALL"""

MATCHED_GATHERINGS = f"""
    SELECT specimen_id, {VISIT_COLUMNS}, min(gathering_id) AS gathering_id
    FROM {CLEAN_STAGING} JOIN {STORED_VISITS} USING ({VISIT_COLUMNS}) GROUP BY ALL"""

STORED_VALUES = f"""
    WITH record AS MATERIALIZED (
        FROM {CLEAN_STAGING} WHERE gathering_responsible NOT IN (
            SELECT name FROM gathering_responsible GROUP BY name HAVING count(*) > 1))
    SELECT specimen_id, taxon_id, scientific_name, record.gathering_responsible,
           (SELECT scientific_name FROM taxon WHERE taxon_id = record.taxon_id) AS stored_name,
           (SELECT gathering_responsible_id FROM gathering_responsible
            WHERE name = record.gathering_responsible) AS gathering_responsible_id
    FROM record"""

NEW_RECORDS = f"SELECT {RECORD_COLUMNS} FROM {CLEAN_STAGING} ANTI JOIN specimen USING (specimen_id)"

NEW_VISITS = f"""
    SELECT {VISIT_COLUMNS}, count(*) AS records
    FROM {CLEAN_STAGING} ANTI JOIN {STORED_VISITS} USING ({VISIT_COLUMNS}) GROUP BY ALL"""

DUPLICATE_SPECIMEN_IDS = """
    SELECT specimen_id, count(*) + count(DISTINCT specimen.specimen_id) AS copies
    FROM specimen_staging LEFT JOIN specimen USING (specimen_id)
    WHERE specimen_id IS NOT NULL GROUP BY ALL HAVING copies > 1"""

RECORDS_AT_UNKNOWN_SITES = """
    SELECT specimen_id, batch_no, site_id
    FROM specimen_staging ANTI JOIN site USING (site_id) WHERE site_id IS NOT NULL"""
