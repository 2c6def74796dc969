-- with: select_projects, match_exports, latest_labels, classify_files, canonical_names, stamp_run
WITH files AS (
  SELECT DISTINCT l.run_id, k.project_id, l.path, c.target_name,
         regexp_extract(c.target_name, '^(.*)_R([12])\.fastq\.gz$', 1) AS sample_id, regexp_extract(c.target_name, '^(.*)_R([12])\.fastq\.gz$', 2) AS mate
  FROM fastq_listing l JOIN classify_files k USING (path) JOIN canonical_names c USING (path)
  JOIN select_projects s ON s.run_id = l.run_id AND s.project_id = k.project_id AND s.checksum_sheet
  WHERE strpos(l.path, '/Analysis/tmp/') = 0 AND regexp_matches(c.target_name, '_R[12]\.fastq\.gz$')
), samples AS (
  SELECT run_id, project_id, sample_id, max(target_name) FILTER (mate = '1') AS r1, max(target_name) FILTER (mate = '2') AS r2,
         max(md5(content)) FILTER (mate = '1') AS read1_md5, max(md5(content)) FILTER (mate = '2') AS read2_md5
  FROM files LEFT JOIN file_contents USING (path) GROUP BY run_id, project_id, sample_id
  HAVING count(*) FILTER (mate = '1') = 1 AND count(*) FILTER (mate = '2') = 1 AND count(content) = 2
), dated AS (SELECT DISTINCT run_id, run_date FROM stamp_run)
SELECT run_id, project_id, project_id || '_SampleInformationForm_' || run_date || '.csv' AS sheet_name,
       row_number() OVER (PARTITION BY run_id, project_id
         ORDER BY try_cast(nullif(regexp_extract(sample_id, '[0-9]+$'), '') AS HUGEINT) NULLS LAST, sample_id) AS position,
       sample_id, coalesce(label, '') AS customer_label,
       's3://seqarchive-demo/fastq/' || project_id || '/' || run_date || '/' || r1 AS read1_path,
       's3://seqarchive-demo/fastq/' || project_id || '/' || run_date || '/' || r2 AS read2_path, read1_md5, read2_md5
FROM samples LEFT JOIN dated USING (run_id) LEFT JOIN match_exports USING (run_id, project_id)
LEFT JOIN latest_labels ON latest_labels.export_file = match_exports.export_file AND latest_labels.folder = match_exports.folder AND sample_key = sample_id
