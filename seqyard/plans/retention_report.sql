WITH f AS (SELECT DISTINCT path, run_id, size_bytes FROM fastq_listing
           WHERE ends_with(name, '.fastq.gz')
             AND modified_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 28 DAY)
SELECT path, run_id, size_bytes, row_number() OVER (ORDER BY path) AS position FROM f
