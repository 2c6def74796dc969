WITH cells AS (
  UNPIVOT (SELECT source_file, row_no, num, project_id, n_samples, customer, run_date, sequencing_id,
                  "concat", bi, analysis_file, md5, metagenomics_bi, metatranscriptomics_bi, epigenetics_bi,
                  total_rna_bi FROM run_manifest)
  ON num, project_id, n_samples, customer, run_date, sequencing_id, "concat", bi, analysis_file, md5,
     metagenomics_bi, metatranscriptomics_bi, epigenetics_bi, total_rna_bi
  INTO NAME "column" VALUE value),
first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
  FROM run_manifest GROUP BY source_file),
keyed AS (
  SELECT source_file, row_no, regexp_replace(project_id, '^\s+|\s+$', '', 'g') AS pid FROM run_manifest)
SELECT source_file, row_no, "column", 'whitespace' AS rule, value FROM cells
WHERE value <> regexp_replace(value, '^\s+|\s+$', '', 'g')
UNION ALL
SELECT source_file, row_no, "column", 'project_id', value FROM cells
WHERE "column" = 'project_id' AND NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[A-Za-z0-9]+')
UNION ALL
SELECT source_file, row_no, "column", 'characters', value FROM cells
WHERE "column" <> 'project_id'
  AND NOT regexp_full_match(value, CASE WHEN "column" = 'customer' THEN '[A-Za-z0-9_, -]*' ELSE '[A-Za-z0-9_,-]*' END)
UNION ALL
SELECT m.source_file, m.row_no, NULL, 'run_mismatch', NULL FROM run_manifest m JOIN first_rows f USING (source_file)
WHERE m.sequencing_id IS DISTINCT FROM f.run_id OR m.run_date IS DISTINCT FROM f.run_date
UNION ALL
SELECT source_file, row_no, NULL, 'repeated_project', NULL FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, pid ORDER BY row_no) AS k FROM keyed WHERE pid IS NOT NULL)
WHERE k > 1
