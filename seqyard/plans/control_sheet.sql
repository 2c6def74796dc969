WITH f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
           WHERE starts_with(name, 'Extra') AND ends_with(name, '.fastq.gz')),
k AS (SELECT *, starts_with(name, 'Extra') AS is_control,
  CASE WHEN starts_with(name, 'Extra')
       THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
            || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                    THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                    ELSE split_part(name, '_', 2) END
       ELSE split_part(name, '_', 1) END AS project_id,
  CASE WHEN starts_with(name, 'Extra') AND split_part(name, '_', 2) IN ('PZRE', 'P', 'NZRE', 'N')
       THEN regexp_replace(name, '_S\d+_(.*)_001', '\1')
       ELSE regexp_replace(name, '_S\d+_L00\d(.*)_001', '\1') END AS target_name FROM f),
t AS (SELECT DISTINCT run_id, split_part(target_name, '_', 1) AS token1, split_part(target_name, '_', 2) AS token2
      FROM k WHERE project_id IN ('ExtraP', 'ExtraPZRE'))
SELECT run_id, token1, token2, 'novaseq' || substr(run_id, 3, 6) AS run_label, token1 || '.' || token2 AS unique_label,
  row_number() OVER (PARTITION BY run_id ORDER BY TRY_CAST(regexp_extract(token1, '^Extra([0-9]+)', 1) AS BIGINT), token2) AS position
FROM t WHERE starts_with(token2, 'P')
