-- with: classify_files, canonical_names
WITH files AS (
  SELECT DISTINCT l.run_id, l.folder, k.project_id, l.path, k.name, k.lane, content, md5(content) AS digest, f.path IS NOT NULL AS known,
         regexp_extract(c.target_name, '^(.*)_R([12])\.fastq\.gz$', 1) AS sample_id, regexp_extract(c.target_name, '^(.*)_R([12])\.fastq\.gz$', 2) AS mate
  FROM fastq_listing l JOIN classify_files k USING (path) JOIN canonical_names c USING (path) LEFT JOIN file_contents f USING (path)
  WHERE regexp_matches(c.target_name, '_R[12]\.fastq\.gz$')
), samples AS (
  SELECT run_id, folder, project_id, sample_id, count(*) AS files,
    CASE WHEN coalesce(list_sort(list(coalesce(lane, -1)) FILTER (mate = '1')), []) <> coalesce(list_sort(list(coalesce(lane, -1)) FILTER (mate = '2')), []) THEN 'mates_differ'
         WHEN NOT bool_and(known) THEN 'missing' WHEN min(octet_length(content)) = 0 THEN 'size_mismatch'
         WHEN count(DISTINCT mate || digest) < count(*) THEN 'identical' ELSE 'merged' END AS outcome,
    md5(unhex(string_agg(hex(content), '' ORDER BY lane NULLS LAST, name) FILTER (mate = '1'))) AS m1,
    md5(unhex(string_agg(hex(content), '' ORDER BY lane NULLS LAST, name) FILTER (mate = '2'))) AS m2
  FROM files GROUP BY ALL HAVING count(*) FILTER (mate = '1') > 1 OR count(*) FILTER (mate = '2') > 1
)
SELECT run_id, folder, project_id, sample_id, files, outcome,
       CASE WHEN outcome = 'merged' THEN m1 END AS read1_md5, CASE WHEN outcome = 'merged' THEN m2 END AS read2_md5
FROM samples
