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
data_tasks AS (
  SELECT run_id, project_id,
    project_id || CASE slot WHEN 1 THEN '_1' ELSE '_2' END AS task_key,
    regexp_extract(dest, '^s3://([^/]+)/?', 1) AS bucket, regexp_extract(dest, '^s3://[^/]+/?(.*)$', 1) AS prefix
  FROM filled WHERE dest IS NOT NULL AND slot <= 2),
renames AS (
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
  opted AS (SELECT DISTINCT run_id, project_id FROM rows WHERE rename),
  all_files AS (SELECT *, starts_with(name, 'Extra') AS is_control,
    CASE WHEN starts_with(name, 'Extra')
         THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
              || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                      THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                      ELSE split_part(name, '_', 2) END
         ELSE split_part(name, '_', 1) END AS project_id,
    CASE WHEN starts_with(name, 'Extra') AND split_part(name, '_', 2) IN ('PZRE', 'P', 'NZRE', 'N')
         THEN regexp_replace(name, '_S\d+_(.*)_001', '\1')
         ELSE regexp_replace(name, '_S\d+_L00\d(.*)_001', '\1') END AS target_name FROM (SELECT DISTINCT path, run_id, folder, name, size_bytes FROM fastq_listing
    WHERE ends_with(name, '.fastq.gz') AND NOT starts_with(lower(name), 'undetermined'))),
  blocked AS (SELECT DISTINCT run_id, project_id FROM all_files GROUP BY run_id, folder, project_id
              HAVING count(DISTINCT target_name) < count(*)),
  cands AS (SELECT * FROM all_files WHERE strpos(path, '/Analysis/tmp/') = 0
              AND (run_id, project_id) IN (SELECT (run_id, project_id) FROM opted))
  SELECT run_id, project_id, path AS src, folder || '/' || target_name AS dst FROM cands
  WHERE target_name <> name AND (run_id, project_id) NOT IN (SELECT (run_id, project_id) FROM blocked)
),
f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
      WHERE ends_with(name, '.fastq.gz') AND NOT starts_with(lower(name), 'undetermined') AND strpos(path, '/Analysis/tmp/') = 0),
k AS (SELECT *, CASE WHEN starts_with(name, 'Extra')
       THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
            || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                    THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                    ELSE split_part(name, '_', 2) END
       ELSE split_part(name, '_', 1) END AS project_id,
  CASE WHEN starts_with(name, 'Extra') AND split_part(name, '_', 2) IN ('PZRE', 'P', 'NZRE', 'N')
       THEN regexp_replace(name, '_S\d+_(.*)_001', '\1')
       ELSE regexp_replace(name, '_S\d+_L00\d(.*)_001', '\1') END AS target_name FROM f),
delivered AS (
  SELECT k.path, k.run_id, k.project_id, CASE WHEN k.target_name = k.name THEN k.name ELSE k.target_name END AS final_name
  FROM k WHERE k.target_name = k.name OR k.path IN (SELECT src FROM renames))
SELECT d.run_id, t.task_key, d.path AS src, t.bucket,
  CASE WHEN starts_with(t.prefix || d.final_name, 'coldstore/') THEN 'cold_private_tagged'
       WHEN t.bucket = 'seqarchive-demo' THEN 'public_read' ELSE 'default' END AS policy
FROM delivered d JOIN data_tasks t ON t.run_id = d.run_id AND t.project_id = d.project_id
