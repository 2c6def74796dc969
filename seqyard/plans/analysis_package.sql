-- with: analysis_sheet, match_exports, latest_labels, control_sheet, canonical_names, classify_files
WITH labelled AS (
  SELECT a.*, coalesce(l.label, '') AS own_label
  FROM analysis_sheet a LEFT JOIN match_exports m USING (run_id, project_id)
  LEFT JOIN latest_labels l ON l.export_file = m.export_file AND l.folder = m.folder AND l.sample_key = a.project_id || '_' || a.num
), renamed AS (
  SELECT run_id, bool_and(canonical) AS canonical
  FROM (SELECT DISTINCT run_id, path FROM fastq_listing) JOIN canonical_names c USING (path) JOIN classify_files k USING (path)
  WHERE project_id IN ('ExtraP', 'ExtraPZRE') AND starts_with(split_part(target_name, '_', 2), 'P') GROUP BY run_id
)
SELECT run_id, CASE WHEN min(own_label) OVER (PARTITION BY run_id, project_id) <> '' THEN project_id || '.csv' ELSE sheet_name END AS sheet_name,
       num::VARCHAR AS num, project_id, run_label, group_id, seq_type, own_label AS unique_label, subgroup, own_label <> '' AS labelled
FROM labelled
UNION ALL
SELECT run_id, CASE WHEN canonical THEN 'zr0000.ZRE.csv' ELSE 'zr0000.ZRE_ERROR_WARNING_FILES_NOT_RENAMED.csv' END,
       token2, token1, run_label, 'PositiveControls', 'illumina.pe', unique_label, '', true
FROM control_sheet JOIN renamed USING (run_id)
