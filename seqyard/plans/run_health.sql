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
counted AS (SELECT DISTINCT path, run_id, name FROM fastq_listing WHERE ends_with(name, '.fastq.gz')),
c AS (SELECT run_id, split_part(name, '_', 1) AS project_id, count(*) AS actual_files FROM counted GROUP BY ALL),
recon AS (SELECT p.run_id, coalesce(coalesce(c.actual_files, 0) = CAST(p.n_samples AS BIGINT) * 2, false) AS ok
          FROM projects p LEFT JOIN c USING (run_id, project_id)),
samples AS (SELECT *, starts_with(name, 'Extra') AS is_control,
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
blocked AS (SELECT run_id, count(DISTINCT project_id) AS n FROM (
              SELECT run_id, project_id FROM samples GROUP BY run_id, folder, project_id
              HAVING count(DISTINCT target_name) < count(*)) GROUP BY run_id),
orphans AS (SELECT run_id, count(*) AS n FROM samples s
            WHERE strpos(path, '/Analysis/tmp/') = 0 AND NOT is_control
              AND NOT EXISTS (SELECT 1 FROM rows r WHERE r.run_id = s.run_id AND r.project_id = s.project_id)
            GROUP BY run_id),
runs AS (SELECT run_id, count(*) - count(DISTINCT path) AS duplicate_listings FROM fastq_listing GROUP BY run_id),
empty AS (SELECT run_id, count(*) AS n FROM samples WHERE size_bytes = 0 GROUP BY run_id),
rc AS (SELECT run_id, count(*) FILTER (WHERE ok) AS ok_n, count(*) FILTER (WHERE NOT ok) AS err_n FROM recon GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(rc.ok_n, 0) AS BIGINT) AS projects_ok, CAST(coalesce(rc.err_n, 0) AS BIGINT) AS projects_error,
  CAST(coalesce(b.n, 0) AS BIGINT) AS blocked, CAST(coalesce(o.n, 0) AS BIGINT) AS orphans,
  CAST(r.duplicate_listings AS BIGINT) AS duplicate_listings, CAST(coalesce(e.n, 0) AS BIGINT) AS empty_files
FROM runs r LEFT JOIN rc USING (run_id) LEFT JOIN blocked b USING (run_id) LEFT JOIN orphans o USING (run_id)
LEFT JOIN empty e USING (run_id)
