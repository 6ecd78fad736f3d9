"""DuckDB SQL equivalents of the jobs in ``staging``."""

from accessio.jobs.common_sql import (
    CLEAN_STAGING,
    GATHERING_KEY,
    IS_COMPLETE,
    RECORD_COLUMNS,
    RECORD_ORDER,
    STORED_VISITS,
    VISIT_COLUMNS,
    catalogue,
    expand_template,
    last_id,
)

CLEAN_RECORDS = f"SELECT {RECORD_COLUMNS} FROM {CLEAN_STAGING}"

RANKED_DUPLICATES = f"""
    SELECT {RECORD_COLUMNS}, row_number() OVER copies AS copy_no, rank() OVER copies > 1 AS differs
    FROM specimen_staging
    WHERE {IS_COMPLETE}
    WINDOW copies AS (PARTITION BY specimen_id ORDER BY {RECORD_ORDER})
    QUALIFY count(*) OVER (PARTITION BY specimen_id) > 1"""

CLEANING_COUNTS = f"""
    WITH marked AS (
        SELECT *, {IS_COMPLETE} AS complete,
               min(batch_no) FILTER ({IS_COMPLETE}) OVER (PARTITION BY specimen_id) AS first_batch
        FROM specimen_staging),
    counted AS (
        SELECT batch_no, count(*) AS total_rows, count(*) FILTER (complete) AS complete_rows,
               count(DISTINCT ({RECORD_COLUMNS})) FILTER (complete) AS versions,
               count(DISTINCT specimen_id) FILTER (complete) AS kept_rows,
               count(DISTINCT specimen_id) FILTER (complete AND first_batch < batch_no) AS seen
        FROM marked GROUP BY batch_no)
    SELECT batch_no, total_rows, total_rows - complete_rows AS incomplete_rows,
           complete_rows - versions AS identical_repeats,
           versions - kept_rows AS conflicting_repeats, kept_rows, seen AS seen_before
    FROM counted"""

_COLUMN_DIFF_EXPRS = expand_template(
    "CASE WHEN staged.@ IS DISTINCT FROM kept.@ THEN '@' END", RECORD_COLUMNS
)

STAGING_CATALOGUE_DIFF = f"""
    WITH compared AS (
        SELECT specimen_id, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS differing, CASE
            WHEN kept.taxon_id IS NULL THEN 'staged_only'
            WHEN staged.taxon_id IS NULL THEN 'stored_only'
            WHEN differing = '' THEN 'same'
            ELSE 'changed' END AS status
        FROM {CLEAN_STAGING} staged FULL JOIN {catalogue()} kept USING (specimen_id))
    SELECT specimen_id, status, CASE WHEN status = 'changed' THEN differing END AS changed_columns
    FROM compared"""

NUMBERED_NEW_VISITS = f"""
    SELECT *, {last_id("gathering")} + row_number() OVER (ORDER BY {VISIT_COLUMNS}) AS gathering_id
    FROM (SELECT {VISIT_COLUMNS} FROM specimen_staging WHERE {expand_template("@ IS NOT NULL", VISIT_COLUMNS, " AND ")}
          EXCEPT SELECT {VISIT_COLUMNS} FROM {STORED_VISITS})"""

RESOLVED_GATHERINGS = f"""
    WITH by_name AS (
        SELECT name AS gathering_responsible, count(*) AS collectors,
               if(count(*) = 1, min(gathering_responsible_id), NULL) AS gathering_responsible_id
        FROM gathering_responsible GROUP BY name),
    by_visit AS (
        SELECT {GATHERING_KEY}, count(*) AS gatherings,
               if(count(*) = 1, min(gathering_id), NULL) AS gathering_id
        FROM gathering GROUP BY {GATHERING_KEY})
    SELECT specimen_id, CASE
            WHEN collectors IS NULL THEN 'unknown_collector'
            WHEN collectors > 1 THEN 'ambiguous_collector'
            WHEN gatherings IS NULL THEN 'unknown_gathering'
            WHEN gatherings > 1 THEN 'ambiguous_gathering'
            ELSE 'resolved' END AS status,
           gathering_responsible_id, gathering_id
    FROM {CLEAN_STAGING}
    LEFT JOIN by_name USING (gathering_responsible)
    LEFT JOIN by_visit USING ({GATHERING_KEY})"""
