-- with: route_projects, count_reconciliation, name_collisions, fill_labels, orphan_files
WITH held AS (
  SELECT DISTINCT run_id, project_id, 'collision' AS blocker FROM name_collisions
  UNION ALL SELECT run_id, project_id, 'file_count' FROM count_reconciliation WHERE status = 'error'
  UNION ALL SELECT DISTINCT run_id, project_id, 'labels' FROM fill_labels WHERE customer_label = ''
  UNION ALL SELECT run_id, project_id, 'no_route' FROM route_projects WHERE warning IS NOT NULL
), projects AS (
  SELECT run_id, project_id, expected_files, actual_files, coalesce((SELECT list_sort(list(blocker)) FROM held h WHERE h.run_id = p.run_id AND h.project_id = p.project_id), []) AS blockers
  FROM route_projects p JOIN count_reconciliation USING (run_id, project_id) WHERE run_id IS NOT NULL AND project_id IS NOT NULL
)
SELECT run_id, project_id, expected_files, actual_files, actual_files // 2 AS samples, blockers, len(blockers) = 0 AS ready, NULL::BIGINT AS orphans FROM projects
UNION ALL
SELECT run_id, NULL, coalesce(sum(expected_files), 0)::BIGINT, sum(actual_files)::BIGINT, (sum(actual_files) // 2)::BIGINT,
       list_sort(list_distinct(flatten(list(blockers)))), bool_and(len(blockers) = 0), (SELECT count(*) FROM orphan_files o WHERE o.run_id = p.run_id)
FROM projects p GROUP BY run_id
