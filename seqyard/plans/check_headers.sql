WITH h AS (
  SELECT sheet_path, regexp_replace(line, '\r$', '') AS line FROM sheet_lines WHERE line_no = 1),
n AS (SELECT sheet_path, line, string_split(replace(replace(line, chr(65279), ''), ';', ','), ',') AS names,
        CASE WHEN strpos(sheet_path, '_Rawdatalinks_') > 0
             THEN ['sample_id', 'customer_label', 'Read1 Download', 'Read2 Download']
             ELSE ['#num', 'projectID', 'RunID', 'GroupID', 'SeqType', 'UniqueLabel', 'Subgroup1'] END AS expected
      FROM h)
SELECT sheet_path, names = expected AS exact,
  list_sort(list_distinct(list_filter(expected, lambda x: NOT list_contains(names, x)))) AS missing,
  list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(expected, x)))) AS extra,
  starts_with(line, chr(65279)) AS bom, strpos(line, ',') > 0 AND strpos(line, ';') = 0 AS delimiter_ok
FROM n
