-- QC summary per origin class of the flattened observations.
WITH links AS (
  SELECT vr.id, s.sample_type FROM variant_reports vr
  LEFT JOIN reports r ON r.report_id = vr.report_id
  LEFT JOIN samples s ON s.sample_id = r.sample_id
), obs AS (
  SELECT v.id, vl.allele_fraction, CASE WHEN l.sample_type IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE l.sample_type END AS sample_type
  FROM variants v LEFT JOIN variant_locations vl ON vl.id = v.id LEFT JOIN links l ON l.id = v.id
), c AS (SELECT CASE WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') = 'sangre' THEN 'germinal' WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') IN ('tumor','tumor en parafina','tumor en parafina (ffpe)','liquido pleural') THEN 'somatica' ELSE 'desconocida' END AS origin, allele_fraction FROM obs),
g AS (SELECT origin, count(*) AS total, 0 AS flagged, avg(allele_fraction) AS af FROM c GROUP BY origin)
SELECT origin, total, CAST(flagged AS BIGINT) AS flagged, total - flagged AS unflagged,
  CAST(round(CAST(100.0 * flagged / total AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct_flagged,
  CAST(NULL AS DOUBLE) AS mean_qual,
  CAST(round(CAST(af AS DECIMAL(38,10)), 4) AS DOUBLE) AS mean_allele_fraction,
  CASE WHEN 100.0 * flagged / total > 5 THEN 'Revisión' ELSE 'OK' END AS status
FROM g
