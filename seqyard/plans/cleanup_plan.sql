-- with: retention_report, transfer_tasks, classify_files, canonical_names
WITH named AS (
  SELECT DISTINCT l.run_id, l.path, k.project_id, c.target_name
  FROM fastq_listing l JOIN classify_files k USING (path) JOIN canonical_names c USING (path)
), sent AS (SELECT DISTINCT run_id, task_key, split_part(src, '/', -1) AS target_name FROM transfer_results WHERE ok),
counted AS (
  SELECT r.path, r.run_id, r.size_bytes, count(t.task_key) AS due, count(s.task_key) AS done,
         (SELECT count(*) FROM named o WHERE o.run_id = r.run_id AND o.target_name = any_value(n.target_name)) AS namesakes
  FROM retention_report r LEFT JOIN named n USING (path)
  LEFT JOIN transfer_tasks t ON t.run_id = r.run_id AND t.project_id = n.project_id AND t.kind = 'data'
  LEFT JOIN sent s ON s.run_id = r.run_id AND s.task_key = t.task_key AND s.target_name = n.target_name
  GROUP BY r.path, r.run_id, r.size_bytes
)
SELECT path, run_id, size_bytes, due, done, due > 0 AND done = due AND namesakes = 1 AS deletable FROM counted
