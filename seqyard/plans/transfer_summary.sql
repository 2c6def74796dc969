WITH g AS (
  SELECT run_id, task_key, count(*) FILTER (WHERE ok) AS sent, count(*) FILTER (WHERE NOT ok) AS failed,
    count(*) FILTER (WHERE attempts > 1) AS retried,
    coalesce(sum(size_bytes) FILTER (WHERE ok), 0) AS bytes_sent,
    min(started_at) AS started_at, max(finished_at) AS finished_at
  FROM transfer_results GROUP BY GROUPING SETS ((run_id, task_key), (run_id)))
SELECT run_id, task_key, CAST(sent AS BIGINT) AS sent, CAST(failed AS BIGINT) AS failed,
  CAST(retried AS BIGINT) AS retried, CAST(bytes_sent AS BIGINT) AS bytes_sent, started_at, finished_at,
  (epoch_us(finished_at) - epoch_us(started_at)) / 60000000.0 AS duration_min
FROM g
