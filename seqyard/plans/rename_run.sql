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
