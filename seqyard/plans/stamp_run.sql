WITH first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
  FROM run_manifest GROUP BY source_file)
SELECT m.source_file, m.row_no, m.project_id, f.run_id, f.run_date,
  (m.sequencing_id IS DISTINCT FROM f.run_id) OR (m.run_date IS DISTINCT FROM f.run_date) AS differs
FROM run_manifest m JOIN first_rows f USING (source_file)
