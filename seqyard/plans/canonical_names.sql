WITH f AS (
SELECT DISTINCT path, run_id, folder, name, size_bytes FROM fastq_listing
WHERE ends_with(name, '.fastq.gz') AND NOT starts_with(lower(name), 'undetermined')
), k AS (
SELECT *, starts_with(name, 'Extra') AS is_control,
  CASE WHEN starts_with(name, 'Extra')
       THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
            || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                    THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                    ELSE split_part(name, '_', 2) END
       ELSE split_part(name, '_', 1) END AS project_id,
  CASE WHEN strpos(name, '_R') > 0 THEN substr(name, 1, strpos(name, '_R') - 1) ELSE name END AS sample_id,
  CASE WHEN starts_with(name, 'Extra') AND split_part(name, '_', 2) IN ('PZRE', 'P', 'NZRE', 'N')
       THEN regexp_replace(name, '_S\d+_(.*)_001', '\1')
       ELSE regexp_replace(name, '_S\d+_L00\d(.*)_001', '\1') END AS target_name
 FROM f)
SELECT path, name, target_name,
  starts_with(name, 'Extra') AND split_part(name, '_', 2) IN ('PZRE', 'P', 'NZRE', 'N') AS keeps_lane,
  target_name = name AS canonical
FROM k
