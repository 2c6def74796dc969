WITH first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
  FROM run_manifest GROUP BY source_file),
rows AS (
  SELECT f.run_id, f.run_date, m.source_file, m.row_no,
    regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
    regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer,
    CASE WHEN regexp_full_match(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g') AS INTEGER) END AS n_samples,
    coalesce(m.renaming = 'yes', false) AS rename
  FROM run_manifest m JOIN first_rows f USING (source_file)),
projects AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, project_id ORDER BY row_no DESC, source_file DESC) AS k
                 FROM rows) WHERE k = 1),
files AS (SELECT DISTINCT folder, export_file FROM label_exports
          WHERE starts_with(export_file, 'exported_csv') AND ends_with(export_file, '.csv')),
m AS (SELECT p.run_id, p.project_id, f.folder, f.export_file FROM projects p JOIN files f
        ON list_contains(string_split_regex(f.export_file, '[_.]'), p.project_id) AND strpos(f.export_file, p.run_id) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, project_id
                     ORDER BY CASE folder WHEN 'exports' THEN 0 WHEN 'working' THEN 1 ELSE 2 END, export_file) AS k,
                     count(*) OVER (PARTITION BY run_id, project_id) AS candidates FROM m)
SELECT p.run_id, p.project_id, r.folder, r.export_file, CAST(coalesce(r.candidates, 0) AS BIGINT) AS candidates
FROM projects p LEFT JOIN (SELECT * FROM ranked WHERE k = 1) r USING (run_id, project_id)
