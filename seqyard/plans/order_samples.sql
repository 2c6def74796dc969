WITH f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
           WHERE ends_with(name, 'gz') AND NOT starts_with(lower(name), 'undetermined')
             AND strpos(path, '/Analysis/tmp/') = 0),
k AS (SELECT *,
  CASE WHEN starts_with(name, 'Extra')
       THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
            || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                    THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                    ELSE split_part(name, '_', 2) END
       ELSE split_part(name, '_', 1) END AS project_id,
  CASE WHEN strpos(name, '_R') > 0 THEN substr(name, 1, strpos(name, '_R') - 1) ELSE name END AS sample_id FROM f),
s AS (SELECT DISTINCT run_id, project_id, sample_id FROM k),
n AS (SELECT *, TRY_CAST(NULLIF(CASE WHEN starts_with(sample_id, 'Extra') THEN regexp_extract(sample_id, '^Extra([0-9]+)', 1)
                                     ELSE regexp_extract(sample_id, '([0-9]+)$', 1) END, '') AS BIGINT) AS sort_num FROM s)
SELECT run_id, project_id, sample_id, sort_num,
  row_number() OVER (PARTITION BY run_id, project_id ORDER BY sort_num ASC NULLS LAST, sample_id) AS position
FROM n
