WITH g AS (
  SELECT run_id, regexp_extract(dst, '^[a-z0-9]+://([^/]+)', 1) AS bucket, count(*) AS copies,
    count(*) FILTER (WHERE ok) AS sent, CAST(coalesce(sum(size_bytes) FILTER (WHERE ok), 0) AS BIGINT) AS bytes,
    (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS wall_seconds
  FROM transfer_results GROUP BY ALL)
SELECT run_id, bucket, copies, sent, bytes, wall_seconds,
  CASE WHEN wall_seconds > 0 THEN bytes / 1048576.0 / wall_seconds END AS mib_per_s
FROM g
