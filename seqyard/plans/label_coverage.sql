WITH filled AS (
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
  listed AS (
    SELECT f.run_id, m.row_no, m.source_file, regexp_replace(m.project_id, '^\s+|\s+$', '', 'g') AS project_id,
      regexp_replace(m.customer, '^\s+|\s+$', '', 'g') AS customer
    FROM run_manifest m JOIN first_rows f USING (source_file)),
  projects AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, project_id ORDER BY row_no DESC, source_file DESC) AS k
                   FROM listed) WHERE k = 1),
  routed AS (
    SELECT p.run_id, p.project_id, coalesce(e.link_slot, l.link_slot) AS link_slot,
      coalesce(e.destinations, l.destinations) AS destinations
    FROM projects p
    LEFT JOIN route_rules e ON e.customer = p.customer
    LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(customer) ORDER BY customer) AS k
                              FROM route_rules WHERE route_class = 'per_sample') WHERE k = 1) l
      ON lower(l.customer) = lower(p.customer)),
  linked AS (
    SELECT r.run_id, r.project_id FROM routed r JOIN sp USING (run_id, project_id)
    WHERE sp.link_sheet AND len(list_filter(r.destinations, lambda d: d.slot = r.link_slot)) > 0),
  ordered AS (
    WITH f AS (SELECT DISTINCT path, run_id, name FROM fastq_listing
               WHERE ends_with(name, 'gz') AND NOT starts_with(lower(name), 'undetermined')
                 AND strpos(path, '/Analysis/tmp/') = 0),
    k AS (SELECT *,
      CASE WHEN starts_with(name, 'Extra')
           THEN regexp_replace(split_part(name, '_', 1), '[0-9]+$', '')
                || CASE WHEN strpos(split_part(name, '_', 2), 'L0') > 0
                        THEN substr(split_part(name, '_', 2), 1, strpos(split_part(name, '_', 2), 'L0') - 1)
                        ELSE split_part(name, '_', 2) END
           ELSE split_part(name, '_', 1) END AS project_id,
      CASE WHEN strpos(name, '_R') > 0 THEN substr(name, 1, strpos(name, '_R') - 1) ELSE name END AS sample_id FROM f),
    s AS (SELECT DISTINCT run_id, project_id, sample_id FROM k),
    n AS (SELECT *, TRY_CAST(NULLIF(CASE WHEN starts_with(sample_id, 'Extra') THEN regexp_extract(sample_id, '^Extra([0-9]+)', 1)
                                         ELSE regexp_extract(sample_id, '([0-9]+)$', 1) END, '') AS BIGINT) AS sort_num FROM s)
    SELECT run_id, project_id, sample_id, sort_num,
      row_number() OVER (PARTITION BY run_id, project_id ORDER BY sort_num ASC NULLS LAST, sample_id) AS position
    FROM n
  ),
  sheet AS (SELECT o.run_id, o.project_id, o.sample_id FROM ordered o JOIN linked USING (run_id, project_id)),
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
  labels AS (
    SELECT export_file, folder, sample_key, arg_max_null(label, row_no) AS label, arg_max_null(dialect, row_no) AS dialect
    FROM label_exports WHERE sample_key IS NOT NULL GROUP BY ALL),
  project_labels AS (
    SELECT c.run_id, c.project_id, l.sample_key, l.label, l.dialect FROM chosen c
    JOIN labels l ON l.export_file = c.export_file AND l.folder = c.folder)
  SELECT s.run_id, s.project_id, s.sample_id,
    CASE WHEN pl.dialect = 'A' AND pl.label IS NOT NULL AND pl.label <> '' THEN pl.label
         WHEN pl.dialect IS NOT NULL AND pl.dialect <> 'A' THEN coalesce(pl.label, '')
         ELSE '' END AS customer_label,
    coalesce((pl.dialect = 'A' AND pl.label IS NOT NULL AND pl.label <> '') OR (pl.dialect <> 'A'), false) AS matched
  FROM sheet s LEFT JOIN project_labels pl
    ON pl.run_id = s.run_id AND pl.project_id = s.project_id AND pl.sample_key = s.sample_id
)
SELECT run_id, project_id, count(*) AS samples, count(*) FILTER (WHERE matched AND customer_label <> '') AS labelled,
  round(count(*) FILTER (WHERE matched AND customer_label <> '') / count(*), 4) AS share
FROM filled GROUP BY run_id, project_id
