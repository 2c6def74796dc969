WITH d AS (SELECT dst FROM transfer_results GROUP BY dst HAVING NOT bool_or(ok)),
f AS (SELECT t.*, row_number() OVER (PARTITION BY t.dst ORDER BY started_at DESC, attempts DESC) AS rn
      FROM transfer_results t JOIN d USING (dst) WHERE NOT ok)
SELECT dst, run_id, task_key, src, attempts, error, coalesce(strpos(error, '403') > 0, false) AS needs_person
FROM f WHERE rn = 1
