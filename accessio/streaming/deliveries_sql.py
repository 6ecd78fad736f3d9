"""DuckDB SQL for the expected output of the ``deliveries`` streams after the last delivery."""

from accessio.jobs.common_sql import IS_COMPLETE, RECORD_COLUMNS, RECORD_ORDER

FIRST_NEW_RECORDS = f"""
    SELECT {RECORD_COLUMNS}, batch_no
    FROM specimen_staging ANTI JOIN specimen USING (specimen_id) WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY batch_no, {RECORD_ORDER}) = 1"""
