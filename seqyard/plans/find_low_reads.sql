-- with: classify_files, canonical_names
WITH files AS (
  SELECT DISTINCT l.run_id, l.path, k.project_id, size_bytes,
         regexp_extract(target_name, '^(.*)_R([12])\.fastq\.gz$', 1) AS sample_id, regexp_extract(target_name, '^(.*)_R([12])\.fastq\.gz$', 2) AS mate
  FROM fastq_listing l JOIN classify_files k USING (path) JOIN canonical_names c USING (path)
  WHERE strpos(l.path, '/Analysis/tmp/') = 0 AND NOT is_control AND regexp_matches(target_name, '_R[12]\.fastq\.gz$')
), samples AS (
  SELECT run_id, project_id, sample_id, sum(size_bytes)::BIGINT AS size_bytes, bool_or(mate = '1') AS r1, bool_or(mate = '2') AS r2
  FROM files GROUP BY ALL HAVING count(size_bytes) = count(*)
), compared AS (SELECT *, median(size_bytes) OVER (PARTITION BY run_id, project_id) AS median_bytes FROM samples)
SELECT run_id, project_id, sample_id, size_bytes, median_bytes,
       CASE WHEN r1 THEN '/seq/' || run_id || '/fastq/' || project_id || '/' || sample_id || '_R1.fastq.gz' END AS localpath_r1,
       CASE WHEN r2 THEN '/seq/' || run_id || '/fastq/' || project_id || '/' || sample_id || '_R2.fastq.gz' END AS localpath_r2
FROM compared WHERE size_bytes < 0.25 * median_bytes
