WITH p AS (SELECT DISTINCT path, folder, name FROM fastq_listing),
m AS (SELECT path AS src, folder || '/' || replace(name, '-', '_') AS dst FROM p
      WHERE replace(name, '-', '_') <> name)
SELECT src, dst, (count(*) OVER (PARTITION BY dst) > 1) OR dst IN (SELECT path FROM p) AS clash FROM m
