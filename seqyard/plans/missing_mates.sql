WITH f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
           WHERE ends_with(name, '.fastq.gz') AND NOT starts_with(lower(name), 'undetermined')
             AND strpos(path, '/Analysis/tmp/') = 0),
k AS (SELECT *,
  CASE WHEN starts_with(name, 'Extra')
       THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
            || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                    THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                    ELSE split_part(name, '_', 2) END
       ELSE split_part(name, '_', 1) END AS project_id,
  CASE WHEN strpos(name, '_R') > 0 THEN substr(name, 1, strpos(name, '_R') - 1) ELSE name END AS sample_id,
  regexp_extract(name, '.*_R([12])', 1) AS mate FROM f),
s AS (SELECT run_id, project_id, sample_id, count(*) AS files,
        coalesce(bool_or(mate = '1'), false) AS has_r1, coalesce(bool_or(mate = '2'), false) AS has_r2
      FROM k GROUP BY ALL)
SELECT * FROM s WHERE NOT (has_r1 AND has_r2)
