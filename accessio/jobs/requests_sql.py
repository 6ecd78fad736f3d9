"""DuckDB reference queries for the lookup, insert and delete jobs in ``requests``."""

from accessio.jobs.common_sql import (
    GATHERING_KEY,
    RANK_COLUMNS,
    expand_template,
    gathering_requests_sql,
    last_id,
)

FOUND_SPECIMENS = """
    SELECT request_seq, specimen.* FROM specimen_requests JOIN specimen USING (specimen_id)
    WHERE op = 'lookup'"""

FOUND_TAXA = """
    SELECT request_seq, taxon.* FROM taxon_requests JOIN taxon USING (taxon_id)
    WHERE op = 'lookup'"""

FOUND_GATHERINGS = f"""
    SELECT request_seq, gathering.*
    FROM {gathering_requests_sql("lookup")} JOIN gathering USING (gathering_date, site_id)"""

SPECIMEN_INSERT_OUTCOMES = """
    WITH calls AS (
        SELECT *, CASE
            WHEN specimen_id IS NULL OR taxon_id IS NULL OR gathering_id IS NULL THEN 'null_value'
            WHEN taxon_id NOT IN (SELECT taxon_id FROM taxon)
              OR gathering_id NOT IN (SELECT gathering_id FROM gathering) THEN 'missing_parent'
            END AS fault
        FROM specimen_requests WHERE op = 'insert')
    SELECT request_seq, specimen_id, specimen_description, specimen_cost[:250] AS specimen_cost,
           taxon_id, gathering_id,
           CASE WHEN specimen_id IN (SELECT specimen_id FROM specimen)
                  OR request_seq > min(request_seq) FILTER (fault IS NULL)
                                   OVER (PARTITION BY specimen_id) THEN 'duplicate'
                ELSE coalesce(fault, 'inserted') END AS status
    FROM calls"""

TAXON_INSERT_OUTCOMES = f"""
    SELECT request_seq, taxon_id, {expand_template("@[:50] AS @", RANK_COLUMNS)},
           scientific_name[:250] AS scientific_name,
           CASE WHEN taxon_id IS NULL THEN 'null_value'
                WHEN taxon_id IN (SELECT taxon_id FROM taxon)
                  OR request_seq > min(request_seq) OVER (PARTITION BY taxon_id) THEN 'duplicate'
                ELSE 'inserted' END AS status
    FROM taxon_requests WHERE op = 'insert'"""

GATHERING_INSERT_OUTCOMES = f"""
    WITH outcomes AS (
        SELECT request_seq, {GATHERING_KEY}, CASE
            WHEN {expand_template("@ IS NULL", GATHERING_KEY, " OR ")} THEN 'null_value'
            WHEN is_stored THEN 'duplicate'
            WHEN site_id NOT IN (SELECT site_id FROM site) OR gathering_responsible_id NOT IN (
                SELECT gathering_responsible_id FROM gathering_responsible) THEN 'missing_parent'
            WHEN request_seq > min(request_seq) OVER (PARTITION BY {GATHERING_KEY}) THEN 'duplicate'
            ELSE 'inserted' END AS status
        FROM {gathering_requests_sql("insert")}
        LEFT JOIN (SELECT DISTINCT {GATHERING_KEY}, true AS is_stored FROM gathering)
        USING ({GATHERING_KEY}))
    SELECT *, CASE WHEN status = 'inserted' THEN
        {last_id("gathering")} + row_number() OVER (PARTITION BY status ORDER BY request_seq)
        END AS gathering_id
    FROM outcomes"""

REMAINING_SPECIMENS = """
    FROM specimen ANTI JOIN (FROM specimen_requests WHERE op = 'delete') USING (specimen_id)"""

TAXON_DELETE_OUTCOMES = """
    WITH usage AS (
        SELECT taxon_id, count(specimen_id) AS specimens
        FROM taxon LEFT JOIN specimen USING (taxon_id) GROUP BY taxon_id)
    SELECT request_seq, taxon_id,
           CASE WHEN specimens > 0 THEN 'blocked'
                WHEN specimens = 0 AND request_seq = min(request_seq) OVER (PARTITION BY taxon_id)
                THEN 'deleted' ELSE 'not_found' END AS status,
           coalesce(specimens, 0) AS blocking_specimens
    FROM taxon_requests LEFT JOIN usage USING (taxon_id) WHERE op = 'delete'"""

GATHERING_DELETE_OUTCOMES = f"""
    WITH usage AS (
        SELECT gathering_date, site_id, count(DISTINCT gathering_id) AS gatherings,
               count(specimen_id) AS specimens
        FROM gathering LEFT JOIN specimen USING (gathering_id) GROUP BY ALL)
    SELECT request_seq, gathering_date, site_id,
           CASE WHEN specimens > 0 THEN 'blocked'
                WHEN specimens = 0
                 AND request_seq = min(request_seq) OVER (PARTITION BY gathering_date, site_id)
                THEN 'deleted' ELSE 'not_found' END AS status,
           if(status = 'not_found', 0, gatherings) AS matched
    FROM {gathering_requests_sql("delete")} LEFT JOIN usage USING (gathering_date, site_id)"""
