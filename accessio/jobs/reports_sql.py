"""DuckDB reference queries for the exact (non-approximate) jobs in ``reports``."""

from accessio.jobs.checks_sql import SITE_COORDINATES
from accessio.jobs.common_sql import RANK_COLUMNS, parse_number_sql

TAXONOMY_TOTALS = f"""
    SELECT CAST(7 - bit_count(grouping({RANK_COLUMNS})) AS INT) AS depth, {RANK_COLUMNS},
           count(*) AS specimens, count(DISTINCT taxon_id) AS taxa, count(cost) AS priced,
           sum(cost) AS total_cost
    FROM (SELECT taxon_id, {parse_number_sql("specimen_cost", "DECIMAL(18, 6)")} AS cost FROM specimen)
    JOIN taxon USING (taxon_id)
    GROUP BY ROLLUP ({RANK_COLUMNS}) HAVING specimens > 0"""

SITE_DIVERSITY = """
    WITH shares AS (
        SELECT site_id, count(*) AS found, found / sum(found) OVER (PARTITION BY site_id) AS share
        FROM specimen JOIN gathering USING (gathering_id) GROUP BY site_id, taxon_id)
    SELECT site.site_id,
           (SELECT count(*) FROM gathering WHERE gathering.site_id = site.site_id) AS gatherings,
           coalesce(sum(found), 0)::BIGINT AS specimens, count(found) AS taxa,
           count(*) FILTER (found = 1) AS singletons, abs(sum(share * ln(share))) AS shannon
    FROM site LEFT JOIN shares USING (site_id) GROUP BY site.site_id"""

TOP_TAXA = """
    SELECT site_id,
           row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, taxon_id)::INT AS place,
           taxon_id, scientific_name, count(*) AS specimens
    FROM specimen JOIN gathering USING (gathering_id) JOIN taxon USING (taxon_id)
    GROUP BY site_id, taxon_id, scientific_name QUALIFY place <= 3"""

TAXON_RANGES = f"""
    SELECT taxon_id, count(DISTINCT site_id) AS sites,
           min(gathering_date) AS first_date, max(gathering_date) AS last_date,
           count(DISTINCT site_id) FILTER (status = 'located') AS located_sites,
           min(latitude_deg) AS south, max(latitude_deg) AS north,
           min(longitude_deg) AS west, max(longitude_deg) AS east
    FROM specimen JOIN gathering USING (gathering_id)
    LEFT JOIN ({SITE_COORDINATES} WHERE status = 'located') USING (site_id)
    GROUP BY taxon_id"""

TRIPS = """
    WITH pauses AS (
        SELECT *, gathering_date - lag(gathering_date)
                  OVER (PARTITION BY gathering_responsible_id ORDER BY gathering_date) AS pause
        FROM gathering),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (pause > 7)
                  OVER (PARTITION BY gathering_responsible_id ORDER BY gathering_date) AS trip_no
        FROM pauses)
    SELECT gathering_responsible_id, trip_no::INT AS trip_no,
           min(gathering_date) AS first_date, max(gathering_date) AS last_date,
           count(DISTINCT gathering_id) AS gatherings, count(DISTINCT site_id) AS sites,
           count(specimen_id) AS specimens
    FROM numbered LEFT JOIN specimen USING (gathering_id) GROUP BY ALL"""

YEARLY_GROWTH = """
    WITH finds AS (
        SELECT kingdom_name, taxon_id, year(gathering_date)::INT AS gathering_year,
               min(gathering_year) OVER (PARTITION BY taxon_id) AS first_year
        FROM specimen JOIN gathering USING (gathering_id) JOIN taxon USING (taxon_id))
    SELECT kingdom_name, gathering_year, count(*) AS specimens, count(DISTINCT taxon_id) AS taxa,
           count(DISTINCT taxon_id) FILTER (gathering_year = first_year) AS new_taxa,
           (sum(specimens) OVER to_date)::BIGINT AS specimens_to_date,
           (sum(new_taxa) OVER to_date)::BIGINT AS taxa_to_date
    FROM finds GROUP BY kingdom_name, gathering_year
    WINDOW to_date AS (PARTITION BY kingdom_name ORDER BY gathering_year)"""

TAXON_PAIRS = """
    WITH present AS (
        SELECT gathering_id, taxon_id, count(*) OVER (PARTITION BY taxon_id) AS gatherings
        FROM specimen GROUP BY gathering_id, taxon_id)
    SELECT a.taxon_id AS taxon_a, b.taxon_id AS taxon_b, count(*) AS shared_gatherings,
           shared_gatherings / (a.gatherings + b.gatherings - shared_gatherings) AS jaccard
    FROM present a JOIN present b ON a.gathering_id = b.gathering_id AND a.taxon_id < b.taxon_id
    GROUP BY a.taxon_id, b.taxon_id, a.gatherings, b.gatherings HAVING shared_gatherings >= 2"""
