SELECT path, any_value(run_id) AS run_id, any_value(folder) AS folder, any_value(name) AS name,
  any_value(size_bytes) AS size_bytes, any_value(modified_at) AS modified_at, count(*) AS listed
FROM fastq_listing GROUP BY path
