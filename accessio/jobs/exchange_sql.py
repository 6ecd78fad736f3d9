"""DuckDB reference queries for the jobs in ``exchange``."""

from accessio.jobs.common_sql import (
    RECORD_COLUMNS,
    catalogue,
    clean_staging_sql,
    expand_template,
    load,
    expand_union_all,
)

ID_COLUMNS = "specimen_id, taxon_id, site_id"

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_FIELD_PROJECTION = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(RECORD_COLUMNS.split(", "), 1)
)
_ID_CAST_TEMPLATE = "if(regexp_full_match(@, ' *[+-]?[0-9]+ *'), TRY_CAST(trim(@) AS BIGINT), NULL) AS @"
_DATE_PATTERN = r" *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?)? *"

# WITH clause whose ``typed`` CTE holds well-formed lines, with raw ID and date strings in ``raw_*``.
PARSED_LINES = f"""
    WITH lines AS (
        SELECT *, regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN})){{17}}') AS well_formed
        FROM import_lines WHERE line NOT IN ('', '{RECORD_COLUMNS.replace(" ", "")}')),
    split AS (
        SELECT line_id, file_name,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
                FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS fields
        FROM lines WHERE well_formed),
    typed AS (
        SELECT * REPLACE (
                   {expand_template(_ID_CAST_TEMPLATE, ID_COLUMNS)},
                   if(regexp_full_match(gathering_date, '{_DATE_PATTERN}')
                      AND trim(gathering_date) >= '0001',
                      TRY_CAST(trim(gathering_date)[:10] AS DATE), NULL) AS gathering_date),
               {expand_template("@ AS raw_@", f"{ID_COLUMNS}, gathering_date")}
        FROM (SELECT line_id, file_name, {_FIELD_PROJECTION} FROM split))"""

_CAST_ERROR_TEMPLATE = "SELECT line_id, '@', file_name, raw_@ FROM typed WHERE raw_@ NOT NULL AND @ IS NULL"
_PARSE_ERRORS = f"""
    SELECT line_id, 'line' AS column_name, file_name, line AS raw_value
    FROM lines WHERE NOT well_formed
    UNION ALL {expand_union_all(_CAST_ERROR_TEMPLATE, f"{ID_COLUMNS}, gathering_date")}"""

IMPORT_ERRORS = f"{PARSED_LINES} {_PARSE_ERRORS}"

IMPORTED_RECORDS = f"""
    {PARSED_LINES}
    SELECT {RECORD_COLUMNS} FROM typed ANTI JOIN ({_PARSE_ERRORS}) USING (line_id)"""

IMPORTED_SPECIMENS = f"""
    {load(clean_staging_sql(f"({IMPORTED_RECORDS})"))}
    SELECT {RECORD_COLUMNS} FROM {catalogue("new_")} ANTI JOIN specimen USING (specimen_id)"""

RECORDS_IN_BOTH_FORMATS = expand_union_all(
    f"SELECT '@' AS file_format, {RECORD_COLUMNS} FROM specimen_staging", "csv, json"
)

CATALOGUE_BY_YEAR = f"""
    SELECT {RECORD_COLUMNS}, CAST(year(gathering_date) AS INT) AS gathering_year FROM {catalogue()}"""
