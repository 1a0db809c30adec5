-- Share of the somatic cohort's people with a mutation in each gene of a published study.
WITH found AS (
  SELECT p.national_id, upper(trim((SELECT CASE WHEN g IS NULL OR g = '' OR (starts_with(lower(g), 'chr') AND contains(g, ':')) THEN NULL ELSE g END FROM (SELECT trim(coalesce(nullif(regexp_extract(list_filter(regexp_extract_all(description, '\(([A-Za-z0-9._-]+)\)', 1), lambda t: NOT (starts_with(t, 'c.') OR starts_with(t, 'p.')))[1], '.*', 0), ''), nullif(regexp_extract(description, '^([A-Za-z0-9._-]+)\s*\(', 1), ''))) AS g)))) AS gene
  FROM variants v JOIN variant_reports vr ON vr.id = v.id JOIN reports r ON r.report_id = vr.report_id
  JOIN samples s ON s.sample_id = r.sample_id JOIN patients p ON p.patient_id = s.patient_id
  WHERE CASE WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') = 'sangre' THEN 'germinal' WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') IN ('tumor','tumor en parafina','tumor en parafina (ffpe)','liquido pleural') THEN 'somatica' ELSE 'desconocida' END = 'somatica'
), cases AS (SELECT count(DISTINCT national_id) AS n FROM found),
mutated AS (SELECT gene, count(DISTINCT national_id) AS n FROM found GROUP BY gene)
SELECT upper(trim(g.gene_symbol)) AS gene, coalesce(m.n, 0) AS cohort_mutated, c.n AS cohort_cases,
  coalesce(m.n, 0) / nullif(c.n, 0) AS cohort_fraction, g.fraction_altered AS study_fraction,
  coalesce(m.n, 0) / nullif(c.n, 0) - g.fraction_altered AS difference
FROM study_gene_stats g CROSS JOIN cases c LEFT JOIN mutated m ON m.gene = upper(trim(g.gene_symbol))
WHERE g.study_id = 'atlas_pan_tumoral' AND g.panel_id = 'panel_500'
