"""DuckDB reference queries for the exact (non-approximate) jobs in ``profiling``."""

from accessio.jobs.common_sql import RECORD_COLUMNS, expand_union_all

COLUMN_PROFILES = expand_union_all(
    """
    SELECT '@' AS column_name, count(*) AS total_rows, count(*) - count(@) AS null_rows,
           count(DISTINCT @) AS distinct_values,
           if(typeof(min(@)) = 'VARCHAR', count(*) FILTER (@::VARCHAR = ''), NULL) AS empty_rows,
           if(typeof(min(@)) = 'VARCHAR', max(length(@::VARCHAR))::INT, NULL) AS max_length
    FROM specimen_staging""",
    RECORD_COLUMNS,
)

DEPENDENCY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, '{dependent}' AS dependent_column, count(*) AS key_values,
           count(*) FILTER (versions > 1) AS broken_keys,
           coalesce(sum(minority), 0)::BIGINT AS minority_rows
    FROM (SELECT count(*) AS versions, sum(copies) - max(copies) AS minority
          FROM (SELECT {key}, {dependent}, count(*) AS copies
                FROM specimen_staging WHERE {key} IS NOT NULL GROUP BY ALL)
          GROUP BY {key})"""
    for key in ("specimen_id", "taxon_id", "site_id")
    for dependent in RECORD_COLUMNS.split(", ")
    if dependent != key
)
