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
chosen AS (
  WITH first_rows AS (
    SELECT source_file, arg_min_null(sequencing_id, row_no) AS run_id, arg_min_null(run_date, row_no) AS run_date
    FROM run_manifest GROUP BY source_file),
  rows AS (
    SELECT f.run_id, f.run_date, m.source_file, m.row_no,
      regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
      regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer,
      CASE WHEN regexp_full_match(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
           THEN TRY_CAST(regexp_replace(m.n_samples, '^\s+|\s+$', '', 'g') AS INTEGER) END AS n_samples,
      coalesce(m.renaming = 'yes', false) AS rename
    FROM run_manifest m JOIN first_rows f USING (source_file)),
  projects AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, project_id ORDER BY row_no DESC, source_file DESC) AS k
                   FROM rows) WHERE k = 1),
  files AS (SELECT DISTINCT folder, export_file FROM label_exports
            WHERE starts_with(export_file, 'exported_csv') AND ends_with(export_file, '.csv')),
  m AS (SELECT p.run_id, p.project_id, f.folder, f.export_file FROM projects p JOIN files f
          ON list_contains(string_split_regex(f.export_file, '[_.]'), p.project_id) AND strpos(f.export_file, p.run_id) > 0),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, project_id
                       ORDER BY CASE folder WHEN 'exports' THEN 0 WHEN 'working' THEN 1 ELSE 2 END, export_file) AS k,
                       count(*) OVER (PARTITION BY run_id, project_id) AS candidates FROM m)
  SELECT p.run_id, p.project_id, r.folder, r.export_file, CAST(coalesce(r.candidates, 0) AS BIGINT) AS candidates
  FROM projects p LEFT JOIN (SELECT * FROM ranked WHERE k = 1) r USING (run_id, project_id)
),
idmap AS (
  WITH l AS (SELECT export_file, folder, sample_key, arg_max_null(label, row_no) AS label,
               arg_max_null(dialect, row_no) AS dialect
             FROM label_exports WHERE sample_key IS NOT NULL GROUP BY ALL),
  c AS (SELECT export_file, folder, sample_key,
          replace(replace(replace(label, '.', '-'), ' ', ''), chr(9), '') AS label
        FROM l WHERE dialect = 'B' AND sample_key <> '' AND label IS NOT NULL AND label <> '' AND label <> '0')
  SELECT export_file, folder, sample_key, label,
    CASE WHEN strpos(label, '-') = 0 OR strpos(label, 'STOOL') = 0 THEN 'label'
         WHEN strpos(sample_key, 'zr') = 0 OR strpos(sample_key, '_') = 0 THEN 'id' END AS reject_reason
  FROM c
),
ids AS (
  SELECT DISTINCT c.run_id, c.project_id, i.sample_key, i.label FROM chosen c
  JOIN idmap i ON i.export_file = c.export_file AND i.folder = c.folder WHERE i.reject_reason IS NULL),
label_ids AS (SELECT run_id, project_id, label, count(DISTINCT sample_key) AS n FROM ids GROUP BY ALL),
f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
      WHERE ends_with(name, '.fastq.gz') AND NOT starts_with(lower(name), 'undetermined') AND strpos(path, '/Analysis/tmp/') = 0),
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
files AS (SELECT DISTINCT k.run_id, k.project_id, k.target_name AS name FROM k
          JOIN sp ON sp.run_id = k.run_id AND sp.project_id = k.project_id WHERE sp.per_sample),
by_id AS (
  SELECT f.*, split_part(f.name, '_', 1) || '_' || split_part(f.name, '_', 2) AS lab_id, i.label, li.n
  FROM files f
  LEFT JOIN ids i ON i.run_id = f.run_id AND i.project_id = f.project_id
    AND i.sample_key = split_part(f.name, '_', 1) || '_' || split_part(f.name, '_', 2)
  LEFT JOIN label_ids li ON li.run_id = f.run_id AND li.project_id = f.project_id AND li.label = i.label),
known AS (
  SELECT f.run_id, f.project_id, f.name, arg_max(i.label, length(i.label)) AS known_label FROM files f
  JOIN (SELECT DISTINCT run_id, project_id, label FROM ids) i
    ON i.run_id = f.run_id AND i.project_id = f.project_id AND starts_with(f.name, i.label)
  GROUP BY ALL),
o AS (
  SELECT b.*, kn.known_label,
    CASE WHEN b.label IS NOT NULL AND b.n > 1 THEN 'collision' WHEN b.label IS NOT NULL THEN 'renamed'
         WHEN kn.known_label IS NOT NULL THEN 'already_renamed' ELSE 'not_found' END AS outcome
  FROM by_id b LEFT JOIN known kn ON kn.run_id = b.run_id AND kn.project_id = b.project_id AND kn.name = b.name)
SELECT run_id, name, outcome,
  CASE outcome WHEN 'renamed' THEN label || substr(name, length(lab_id) + 1) WHEN 'already_renamed' THEN name END AS new_name,
  CASE outcome WHEN 'renamed' THEN label WHEN 'already_renamed' THEN known_label END AS folder
FROM o
