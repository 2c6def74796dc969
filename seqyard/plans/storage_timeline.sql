WITH files AS (SELECT DISTINCT path, size_bytes, modified_at::DATE AS first_day FROM fastq_listing WHERE ends_with(name, '.fastq.gz')),
days AS (SELECT unnest(generate_series(min(first_day), max(first_day) + 27, INTERVAL 1 DAY))::DATE AS day FROM files)
SELECT day, count(path) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, coalesce(sum(size_bytes) FILTER (first_day = day), 0)::BIGINT AS added_bytes
FROM days LEFT JOIN files ON day BETWEEN first_day AND first_day + 27 GROUP BY day
