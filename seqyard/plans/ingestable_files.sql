SELECT DISTINCT path, run_id, regexp_extract(path, '/Analysis/([0-9]+)/Data/BCLConvert/fastq/[^/]*$', 1) AS demux,
  name, size_bytes, modified_at
FROM fastq_listing
WHERE ends_with(name, '.gz') AND NOT starts_with(lower(name), 'undetermined')
  AND regexp_matches(path, '/Analysis/([0-9]+)/Data/BCLConvert/fastq/[^/]*$')
