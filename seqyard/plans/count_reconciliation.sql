WITH first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
  FROM run_manifest GROUP BY source_file),
typed AS (
  SELECT f.run_id, f.run_date, m.source_file, m.row_no,
    regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
    regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer,
    CASE WHEN regexp_matches(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g') AS INTEGER) END AS n_samples,
    coalesce(m.renaming = 'yes', false) AS rename
  FROM run_manifest m JOIN first_rows f USING (source_file)),
projects AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, project_id ORDER BY row_no DESC, source_file DESC) AS rn
                 FROM typed) WHERE rn = 1),
f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing WHERE ends_with(name, '.fastq.gz')),
c AS (SELECT run_id, split_part(name, '_', 1) AS project_id, count(*) AS actual_files,
        count(*) FILTER (WHERE regexp_replace(name, '_S\d+_(.*)_001', '\1') = name
                            OR regexp_replace(name, '_S\d+_L00\d(.*)_001', '\1') = name) AS renamed_files
      FROM f GROUP BY ALL)
SELECT p.run_id, p.project_id, CAST(p.n_samples AS BIGINT) * 2 AS expected_files,
  CAST(coalesce(c.actual_files, 0) AS BIGINT) AS actual_files,
  CAST(coalesce(c.renamed_files, 0) AS BIGINT) AS renamed_files,
  CASE WHEN coalesce(c.actual_files, 0) = CAST(p.n_samples AS BIGINT) * 2 THEN 'ok' ELSE 'error' END AS status
FROM projects p LEFT JOIN c USING (run_id, project_id)
