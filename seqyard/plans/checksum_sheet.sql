WITH f AS (
  SELECT path, md5(content) AS md5, regexp_replace(path, '/[^/]*$', '') AS folder,
    regexp_extract(regexp_extract(path, '[^/]*$', 0), '^(.*)_R([12])\.fastq\.gz$', 1) AS sample_id,
    regexp_extract(regexp_extract(path, '[^/]*$', 0), '^(.*)_R([12])\.fastq\.gz$', 2) AS mate
  FROM payloads WHERE regexp_matches(regexp_extract(path, '[^/]*$', 0), '^(.*)_R([12])\.fastq\.gz$'))
SELECT folder, sample_id, max(path) FILTER (WHERE mate = '1') AS read1_path, max(path) FILTER (WHERE mate = '2') AS read2_path,
  max(md5) FILTER (WHERE mate = '1') AS read1_md5, max(md5) FILTER (WHERE mate = '2') AS read2_md5,
  count(DISTINCT mate) = 2 AS complete
FROM f GROUP BY folder, sample_id
