WITH both_files AS (SELECT export_file FROM label_exports WHERE folder IN ('exports', 'working')
                    GROUP BY export_file HAVING count(DISTINCT folder) = 2),
cells AS (SELECT export_file, folder, row_no, 'sample_key' AS "column", sample_key AS value FROM label_exports
          WHERE export_file IN (SELECT export_file FROM both_files)
          UNION ALL
          SELECT export_file, folder, row_no, 'label', label FROM label_exports
          WHERE export_file IN (SELECT export_file FROM both_files)),
l AS (SELECT * FROM cells WHERE folder = 'exports'), r AS (SELECT * FROM cells WHERE folder = 'working')
SELECT coalesce(l.export_file, r.export_file) AS export_file, coalesce(l.row_no, r.row_no) AS row_no,
  coalesce(l."column", r."column") AS "column", l.value AS left_value, r.value AS right_value
FROM l FULL OUTER JOIN r ON l.export_file = r.export_file AND l.row_no = r.row_no AND l."column" = r."column"
WHERE l.value IS DISTINCT FROM r.value
