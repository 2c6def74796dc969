SELECT path, md5(content) AS md5,
  CASE WHEN ends_with(path, '.fastq.gz') THEN regexp_replace(path, '\.fastq\.gz$', '.md5')
       WHEN ends_with(path, '.gz') THEN regexp_replace(path, '\.gz$', '.md5') ELSE path || '.md5' END AS sidecar_path,
  md5(content) || '  ' || regexp_extract(path, '[^/]*$', 0) || chr(10) AS sidecar_text
FROM payloads
