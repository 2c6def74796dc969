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
per_sample AS (
  SELECT p.run_id, p.project_id, p.n_samples FROM projects p
  WHERE EXISTS (SELECT 1 FROM route_rules r WHERE r.route_class = 'per_sample' AND lower(r.customer) = lower(p.customer))),
p AS (SELECT DISTINCT path FROM (SELECT localpath_r1 AS path FROM low_reads UNION ALL SELECT localpath_r2 FROM low_reads)
      WHERE path IS NOT NULL),
k AS (SELECT path, regexp_extract(path, '[^/]*$', 0) AS name, split_part(path, '/', 3) AS run_id,
        split_part(regexp_extract(path, '[^/]*$', 0), '_', 1) AS project FROM p)
SELECT 'general' AS pool, path, name, run_id FROM k
UNION ALL
SELECT 'per_sample', path, name, run_id FROM k
WHERE (run_id, project) IN (SELECT (run_id, project_id) FROM per_sample)
