WITH l AS (SELECT export_file, folder, sample_key, arg_max_null(label, row_no) AS label,
             arg_max_null(dialect, row_no) AS dialect
           FROM label_exports WHERE sample_key IS NOT NULL GROUP BY ALL),
c AS (SELECT export_file, folder, sample_key,
        replace(replace(replace(label, '.', '-'), ' ', ''), chr(9), '') AS label
      FROM l WHERE dialect = 'B' AND sample_key <> '' AND label IS NOT NULL AND label <> '' AND label <> '0')
SELECT export_file, folder, sample_key, label,
  CASE WHEN strpos(label, '-') = 0 OR strpos(label, 'STOOL') = 0 THEN 'label'
       WHEN strpos(sample_key, 'zr') = 0 OR strpos(sample_key, '_') = 0 THEN 'id' END AS reject_reason
FROM c
