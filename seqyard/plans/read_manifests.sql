WITH m AS (
  SELECT *, ("concat" IS NOT NULL OR bi IS NOT NULL OR analysis_file IS NOT NULL OR md5 IS NOT NULL) AS older
  FROM run_manifest),
t AS (
  SELECT *, regexp_replace(n_samples, '^\s+|\s+$', '', 'g') AS n_cell FROM m)
SELECT source_file, row_no,
  regexp_replace(project_id, '^\s+|\s+$', '', 'g') AS project_id,
  regexp_replace(customer, '^\s+|\s+$', '', 'g') AS customer,
  run_date, sequencing_id,
  CASE WHEN regexp_full_match(n_cell, '[+-]?[0-9]+') THEN TRY_CAST(n_cell AS INTEGER) END AS n_samples,
  coalesce(renaming = 'yes', false) AS rename,
  CASE WHEN older THEN coalesce(lower(regexp_replace(analysis_file, '^\s+|\s+$', '', 'g')) = 'yes', false)
       ELSE coalesce(lower(regexp_replace(metagenomics_bi, '^\s+|\s+$', '', 'g')) = 'yes', false)
         OR coalesce(lower(regexp_replace(metatranscriptomics_bi, '^\s+|\s+$', '', 'g')) = 'yes', false)
         OR coalesce(lower(regexp_replace(epigenetics_bi, '^\s+|\s+$', '', 'g')) = 'yes', false)
         OR coalesce(lower(regexp_replace(total_rna_bi, '^\s+|\s+$', '', 'g')) = 'yes', false) END AS needs_analysis,
  CASE WHEN older THEN coalesce(lower(regexp_replace(md5, '^\s+|\s+$', '', 'g')) = 'yes', false) END AS needs_md5,
  CASE WHEN older THEN 'v1' ELSE 'v2' END AS generation
FROM t
