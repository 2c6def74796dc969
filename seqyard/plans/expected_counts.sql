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
r AS (SELECT p.run_id, p.project_id, p.n_samples,
        coalesce(e.per_sample, l.per_sample) AS per_sample, coalesce(e.extra, l.extra) AS extra,
        coalesce(e.metadata_objects, l.metadata_objects) AS metadata_objects
      FROM projects p
      LEFT JOIN route_rules e ON e.customer = p.customer
      LEFT JOIN route_rules l ON l.route_class = 'per_sample' AND lower(l.customer) = lower(p.customer))
SELECT run_id, project_id, n_samples, CAST(per_sample AS BIGINT) * n_samples + extra AS expected_data,
  metadata_objects AS expected_metadata
FROM r
