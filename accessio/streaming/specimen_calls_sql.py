"""DuckDB SQL for the expected output of the ``specimen_calls`` stream after the last call."""

SPECIMENS_AFTER_CALLS = """
    WITH deletes AS (SELECT specimen_id, request_seq FROM specimen_requests WHERE op = 'delete'),
    untouched AS (FROM specimen ANTI JOIN deletes USING (specimen_id))
    SELECT *, CAST(NULL AS BIGINT) AS source_seq FROM untouched
    UNION ALL
    SELECT specimen_id, specimen_description, specimen_cost[:250], taxon_id, gathering_id,
           request_seq
    FROM specimen_requests made
    SEMI JOIN taxon USING (taxon_id)
    SEMI JOIN gathering USING (gathering_id)
    ANTI JOIN untouched USING (specimen_id)
    ANTI JOIN deletes
      ON deletes.specimen_id = made.specimen_id AND deletes.request_seq > made.request_seq
    WHERE op = 'insert' AND specimen_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY request_seq) = 1"""
