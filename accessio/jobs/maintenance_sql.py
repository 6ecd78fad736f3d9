"""DuckDB SQL reference queries for the jobs in ``maintenance``."""

from accessio.jobs.common_sql import (
    TABLE_COLUMNS,
    gathering_requests_sql,
    expand_union_all,
)

WITHDRAWN_ROWS = f"""
    WITH named AS (
        SELECT gathering_id, min(request_seq) AS request_seq
        FROM {gathering_requests_sql("delete")} JOIN gathering USING (gathering_date, site_id)
        GROUP BY gathering_id)
    SELECT 'gathering' AS table_name, gathering_id AS row_id, request_seq FROM named
    UNION ALL
    SELECT 'specimen', specimen_id, request_seq FROM named JOIN specimen USING (gathering_id)"""

_WITHOUT_SPECIMENS_TEMPLATE = """
    SELECT '@' AS table_name, @_id AS row_id, false AS freed
    FROM @ ANTI JOIN specimen USING (@_id)"""
_WITHOUT_GATHERINGS_TEMPLATE = """
    SELECT '@', @_id, @_id IN (SELECT @_id FROM gathering)
    FROM @ ANTI JOIN (FROM gathering SEMI JOIN specimen USING (gathering_id)) USING (@_id)"""

PURGED_ROWS = f"""
    {expand_union_all(_WITHOUT_SPECIMENS_TEMPLATE, "gathering, taxon")}
    UNION ALL {expand_union_all(_WITHOUT_GATHERINGS_TEMPLATE, "site, gathering_responsible")}"""

GATHERING_SURVIVORS = """
    WITH collectors AS (
        SELECT gathering_responsible_id, min(gathering_responsible_id)
               OVER (PARTITION BY lower(rtrim(name, ' '))) AS kept_responsible_id
        FROM gathering_responsible),
    yields AS (SELECT gathering_id, count(*) AS specimens FROM specimen GROUP BY gathering_id)
    SELECT gathering_id, min(gathering_id) OVER visit AS kept_gathering_id, kept_responsible_id,
           if(gathering_id = kept_gathering_id, coalesce(sum(specimens) OVER visit, 0), 0)::BIGINT
           AS specimens_after
    FROM gathering JOIN collectors USING (gathering_responsible_id)
    LEFT JOIN yields USING (gathering_id)
    WINDOW visit AS (PARTITION BY gathering_date, kept_responsible_id, site_id)"""

TABLE_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{columns.replace(" ", "")}' AS column_names,
           count(*) AS "rows", min({table}_id) AS lowest_id, max({table}_id) AS highest_id
    FROM {table}""" for table, columns in TABLE_COLUMNS.items())
