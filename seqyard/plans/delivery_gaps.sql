WITH first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
  FROM run_manifest GROUP BY source_file),
listed AS (
  SELECT f.run_id, f.run_date, row_number() OVER (PARTITION BY f.run_id ORDER BY m.row_no, m.source_file) AS position,
    regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
    regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer,
    CASE WHEN regexp_full_match(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g') AS INTEGER) END AS n_samples
  FROM run_manifest m JOIN first_rows f USING (source_file)),
runs AS (SELECT run_id, any_value(run_date) AS run_date, count(*) AS listed_rows FROM listed GROUP BY run_id),
markers AS (
  SELECT customer, row_number() OVER (ORDER BY priority, customer) AS k FROM route_rules WHERE route_class = 'marker'),
positioned AS (
  SELECT run_id, run_date, position, project_id, customer, n_samples FROM listed
  UNION ALL
  SELECT r.run_id, r.run_date, r.listed_rows + m.k, m.customer, m.customer, 1 FROM runs r, markers m),
projects AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, project_id ORDER BY position DESC) AS k
                 FROM positioned) WHERE k = 1),
routed AS (
  SELECT p.*, coalesce(e.priority, l.priority) AS priority, coalesce(e.per_sample, l.per_sample) AS per_sample,
    coalesce(e.extra, l.extra) AS extra, coalesce(e.destinations, l.destinations) AS destinations
  FROM projects p
  LEFT JOIN route_rules e ON e.customer = p.customer
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(customer) ORDER BY customer) AS k
                            FROM route_rules WHERE route_class = 'per_sample') WHERE k = 1) l
    ON lower(l.customer) = lower(p.customer)),
slots AS (
  SELECT run_id, run_date, project_id, priority, CAST(per_sample AS BIGINT) * n_samples + extra AS expected_data,
    unnest(destinations) AS d
  FROM routed WHERE destinations IS NOT NULL),
filled AS (
  SELECT *, d.slot AS slot,
    replace(replace(replace(d.template, '{run_id}', run_id), '{project}', project_id), '{run_date}', run_date) AS dest
  FROM slots),
planned AS (
  SELECT DISTINCT run_id,
    project_id || CASE slot WHEN 1 THEN '_1' WHEN 2 THEN '_2' WHEN 3 THEN '_metadata_1' ELSE '_metadata_2' END AS task_key,
    CASE WHEN slot <= 2 THEN 'data' ELSE 'metadata' END AS kind
  FROM filled WHERE dest IS NOT NULL),
attempted AS (SELECT run_id, task_key, count(*) AS copies FROM transfer_results GROUP BY ALL)
SELECT coalesce(p.run_id, a.run_id) AS run_id, coalesce(p.task_key, a.task_key) AS task_key, p.kind,
  coalesce(a.copies, 0) AS copies, CASE WHEN p.task_key IS NULL THEN 'unplanned' ELSE 'not_started' END AS status
FROM planned p FULL OUTER JOIN attempted a ON p.run_id = a.run_id AND p.task_key = a.task_key
WHERE p.task_key IS NULL OR a.task_key IS NULL
