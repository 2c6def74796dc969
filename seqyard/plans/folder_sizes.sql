WITH f AS (SELECT DISTINCT path, run_id, folder, size_bytes FROM fastq_listing)
SELECT run_id, folder, count(*) AS files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes,
  round_even(coalesce(sum(size_bytes), 0) / 1073741824.0, 1) AS gib,
  CAST(count(*) FILTER (WHERE size_bytes IS NULL) AS BIGINT) AS unknown_sizes
FROM f GROUP BY run_id, folder
