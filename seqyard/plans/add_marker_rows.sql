WITH first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id FROM run_manifest GROUP BY source_file),
listed AS (
  SELECT f.run_id, row_number() OVER (PARTITION BY f.run_id ORDER BY m.row_no, m.source_file) AS position,
    regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
    regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer,
    CASE WHEN regexp_full_match(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g') AS INTEGER) END AS n_samples,
    false AS is_marker
  FROM run_manifest m JOIN first_rows f USING (source_file)),
runs AS (SELECT run_id, count(*) AS listed_rows FROM listed GROUP BY run_id),
markers AS (
  SELECT customer, row_number() OVER (ORDER BY priority, customer) AS k FROM route_rules WHERE route_class = 'marker')
SELECT run_id, position, project_id, customer, n_samples, is_marker FROM listed
UNION ALL
SELECT r.run_id, r.listed_rows + m.k, m.customer, m.customer, 1, true FROM runs r, markers m
