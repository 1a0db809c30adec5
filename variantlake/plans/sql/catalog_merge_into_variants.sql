-- Variants snapshot after merging staged catalogue rows, with the action per row.
WITH recs_l AS (
  SELECT line_no, line, string_split(line, chr(9)) AS f FROM vcf_lines WHERE file_name = 'clinical_catalog.vcf'
), recs_c AS (
  SELECT * FROM recs_l
  WHERE NOT starts_with(line, '#') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND len(f) >= 8 AND f[3] <> '' AND f[4] <> ''
), recs AS (
  SELECT line_no, regexp_replace(f[1], '^(?i)chr', '') AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos,
    f[3] AS vcf_id, f[4] AS ref, f[5] AS alt,
    CASE WHEN f[6] = '.' THEN NULL ELSE TRY_CAST(f[6] AS DOUBLE) END AS qual, f[7] AS filter, f[8] AS info
  FROM recs_c WHERE regexp_matches(f[2], '^[+-]?[0-9]+$')
),
idx AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS n FROM recs),
st AS (
  SELECT line_no, regexp_replace(chrom, '^(?i)chr', '') AS chrom, pos, ref, alt, coalesce(qual, 0.0) AS qual,
    CASE WHEN filter IS NULL OR filter = '.' THEN 'PASS' ELSE filter END AS filter,
    coalesce((SELECT CASE WHEN x IS NULL THEN NULL ELSE substr(x, 7) END FROM (SELECT list_filter(string_split(info, ';'), lambda e: starts_with(e, 'CLNVC='))[-1] AS x)), 'ND') AS variant_type, 'ClinVar' AS source,
    CASE WHEN vcf_id = '.' THEN 'CV_' || CAST(n AS VARCHAR) ELSE vcf_id END AS variant
  FROM idx
), staging AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chrom, pos, ref, alt ORDER BY line_no DESC) AS rk FROM st) WHERE rk = 1
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY variant ORDER BY line_no DESC) AS rk2 FROM staging) WHERE rk2 = 1),
existing AS (
  SELECT v.id, v.description,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.chrom ELSE v.chrom END AS chrom,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.pos ELSE v.pos END AS pos,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.ref ELSE v.ref END AS ref,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.alt ELSE v.alt END AS alt,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.qual ELSE v.qual END AS qual,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.filter ELSE v.filter END AS filter,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.variant_type ELSE v.variant_type END AS variant_type,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN b.source ELSE v.source END AS source,
    v.note,
    CASE WHEN b.variant IS NOT NULL AND v.chrom IS NULL THEN 'updated' ELSE 'unchanged' END AS action
  FROM variants v LEFT JOIN best b ON b.variant = v.description
), new AS (
  SELECT * FROM staging s WHERE NOT EXISTS (SELECT 1 FROM variants v WHERE v.description = s.variant)
)
SELECT * FROM existing
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM variants) + row_number() OVER (ORDER BY chrom, pos, ref, alt, line_no) AS id,
  variant AS description, chrom, pos, ref, alt, qual, filter, 'single nucleotide variant' AS variant_type, source,
  'Data loaded from ClinVar VCF' AS note, 'inserted' AS action
FROM new
