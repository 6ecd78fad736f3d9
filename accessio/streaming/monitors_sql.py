"""DuckDB SQL for the expected output of the ``monitors`` streams after the last delivery."""

from accessio.jobs.common_sql import IS_COMPLETE, SITE_COLUMNS, TAXON_COLUMNS

DAILY_ENTRY_COUNTS = f"""
    WITH horizons AS (
        SELECT batch_no, max(max(epoch_us(entered_at))) OVER (
            ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM specimen_staging GROUP BY batch_no),
    marked AS (
        SELECT *, coalesce(newest - epoch_us(entered_at) > 168 * 3600 * 1e6::BIGINT, false) AS late
        FROM specimen_staging JOIN horizons USING (batch_no) WHERE entered_at IS NOT NULL)
    SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_day,
           count(*) FILTER (NOT late) AS on_time_rows,
           count(*) FILTER (NOT late AND NOT ({IS_COMPLETE})) AS incomplete_rows,
           count(*) FILTER (late) AS late_rows
    FROM marked GROUP BY entry_day"""


def _build_conflicts_query(table: str, columns: str) -> str:
    return f"""
    SELECT '{table}' AS entity, {table}_id AS entity_id, min(since) AS first_batch,
           list(since ORDER BY since)[2] AS conflict_batch, count(*) AS versions
    FROM (SELECT {columns}, min(batch_no) AS since FROM specimen_staging
          WHERE {IS_COMPLETE} AND {table}_id IS NOT NULL GROUP BY ALL)
    GROUP BY {table}_id HAVING versions > 1"""


CONFLICT_HISTORY = f"{_build_conflicts_query('taxon', TAXON_COLUMNS)} UNION ALL {_build_conflicts_query('site', SITE_COLUMNS)}"
