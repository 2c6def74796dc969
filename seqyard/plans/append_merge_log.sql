SELECT merged_on, run_id, filename, size_sequence_1, size_sequence_2, size_concatenated, errors,
  count(*) AS copies
FROM merge_history GROUP BY ALL
