-- The 30 genes with most somatic report rows.
WITH rows AS (
  SELECT v.description, s.sample_type FROM variants v
  JOIN variant_reports vr ON vr.id = v.id JOIN reports r ON r.report_id = vr.report_id
  JOIN samples s ON s.sample_id = r.sample_id
), g AS (SELECT (SELECT CASE WHEN g IS NULL OR g = '' OR (starts_with(lower(g), 'chr') AND contains(g, ':')) THEN NULL ELSE g END FROM (SELECT trim(coalesce(nullif(regexp_extract(list_filter(regexp_extract_all(description, '\(([A-Za-z0-9._-]+)\)', 1), lambda t: NOT (starts_with(t, 'c.') OR starts_with(t, 'p.')))[1], '.*', 0), ''), nullif(regexp_extract(description, '^([A-Za-z0-9._-]+)\s*\(', 1), ''))) AS g)) AS gene FROM rows WHERE CASE WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') = 'sangre' THEN 'germinal' WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') IN ('tumor','tumor en parafina','tumor en parafina (ffpe)','liquido pleural') THEN 'somatica' ELSE 'desconocida' END = 'somatica'),
c AS (SELECT gene, count(*) AS n FROM g WHERE gene IS NOT NULL GROUP BY gene)
SELECT gene, n, 'SOMATIC' AS cohort, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, gene) AS rank FROM c) WHERE rank <= 30
