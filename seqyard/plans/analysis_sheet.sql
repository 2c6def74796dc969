WITH sp AS (
  WITH first_rows AS (
    SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id FROM run_manifest GROUP BY source_file),
  rows AS (
    SELECT f.run_id, m.source_file, m.row_no,
      regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
      regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer,
      coalesce(m.renaming = 'yes', false) AS rename,
      (m."concat" IS NOT NULL OR m.bi IS NOT NULL OR m.analysis_file IS NOT NULL OR m.md5 IS NOT NULL) AS older,
      m.analysis_file, m.md5, m.metagenomics_bi, m.metatranscriptomics_bi, m.epigenetics_bi, m.total_rna_bi
    FROM run_manifest m JOIN first_rows f USING (source_file)),
  last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, project_id ORDER BY row_no DESC, source_file DESC) AS k
                   FROM rows) WHERE k = 1),
  typed AS (
    SELECT run_id, project_id, customer, rename, older,
      CASE WHEN older THEN coalesce(lower(trim(analysis_file, E' \t\r\n')) = 'yes', false)
           ELSE coalesce(lower(trim(metagenomics_bi, E' \t\r\n')) = 'yes', false)
             OR coalesce(lower(trim(metatranscriptomics_bi, E' \t\r\n')) = 'yes', false)
             OR coalesce(lower(trim(epigenetics_bi, E' \t\r\n')) = 'yes', false)
             OR coalesce(lower(trim(total_rna_bi, E' \t\r\n')) = 'yes', false) END AS needs_analysis,
      CASE WHEN older THEN coalesce(lower(trim(md5, E' \t\r\n')) = 'yes', false) END AS needs_md5
    FROM last),
  routed AS (
    SELECT t.*, coalesce(e.route_class, l.route_class) AS route_class, coalesce(e.needs_links, l.needs_links) AS needs_links,
      coalesce(e.notify, l.notify) AS notify, (e.customer IS NOT NULL OR l.customer IS NOT NULL) AS has_rule,
      EXISTS (SELECT 1 FROM route_rules p WHERE p.route_class = 'per_sample' AND lower(p.customer) = lower(t.customer)) AS per_sample
    FROM typed t
    LEFT JOIN route_rules e ON e.customer = t.customer
    LEFT JOIN route_rules l ON l.route_class = 'per_sample' AND lower(l.customer) = lower(t.customer))
  SELECT run_id, project_id, rename,
    has_rule AND coalesce(needs_analysis AND route_class <> 'positive_control', false) AS analysis_sheet,
    has_rule AND coalesce(CASE WHEN older THEN needs_md5 ELSE route_class = 'per_sample' END, false) AS checksum_sheet,
    has_rule AND coalesce(needs_links AND NOT starts_with(project_id, 'Extra'), false) AS link_sheet,
    coalesce(per_sample, false) AS per_sample,
    has_rule AND notify IS NOT NULL AS notice
  FROM routed
),
first_rows AS (
  SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
  FROM run_manifest GROUP BY source_file),
runs AS (SELECT DISTINCT run_id, run_date FROM first_rows),
f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
      WHERE ends_with(name, 'gz') AND NOT starts_with(lower(name), 'undetermined') AND strpos(path, '/Analysis/tmp/') = 0),
k AS (SELECT *, starts_with(name, 'Extra') AS is_control,
  CASE WHEN starts_with(name, 'Extra')
       THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
            || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                    THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                    ELSE split_part(name, '_', 2) END
       ELSE split_part(name, '_', 1) END AS project_id,
  CASE WHEN starts_with(name, 'Extra') AND split_part(name, '_', 2) IN ('PZRE', 'P', 'NZRE', 'N')
       THEN regexp_replace(name, '_S\d+_(.*)_001', '\1')
       ELSE regexp_replace(name, '_S\d+_L00\d(.*)_001', '\1') END AS target_name FROM f),
due AS (SELECT k.*, CASE WHEN regexp_full_match(split_part(name, '_', 2), '[0-9]+')
                        THEN TRY_CAST(split_part(name, '_', 2) AS BIGINT) END AS num
        FROM k JOIN sp ON sp.run_id = k.run_id AND sp.project_id = k.project_id WHERE sp.analysis_sheet),
per_project AS (SELECT run_id, project_id, bool_and(target_name = name) AS all_canonical FROM due GROUP BY ALL)
SELECT DISTINCT d.run_id, d.project_id,
  d.project_id || CASE WHEN p.all_canonical THEN '_ADD_UNIQUE_LABELS.csv' ELSE '_WARNING_FILES_NOT_RENAMED.csv' END AS sheet_name,
  d.num, 'novaseqx' || r.run_date AS run_label, '00...AllSamples' AS group_id, 'illumina.pe' AS seq_type,
  '' AS unique_label, '' AS subgroup
FROM due d JOIN per_project p USING (run_id, project_id) JOIN runs r USING (run_id)
WHERE d.num IS NOT NULL
