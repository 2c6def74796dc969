SELECT export_file, folder, sample_key, arg_max_null(label, row_no) AS label, count(*) AS rows
FROM label_exports WHERE sample_key IS NOT NULL GROUP BY ALL
