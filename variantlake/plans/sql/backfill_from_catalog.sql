-- Missing quality, filter, type and catalogue id of variants filled from staging.
WITH vs AS (
  SELECT v.id, c.cchrom AS chrom, v.pos, v.ref, v.alt
  FROM variants v, LATERAL (SELECT (SELECT CASE WHEN upper(n) IN ('M','MT','MTDNA','MITO') OR n = '12920' THEN 'MT' WHEN upper(n) IN ('X','Y') THEN upper(n) WHEN n = '23' THEN 'X' WHEN n = '24' THEN 'Y' ELSE n END FROM (SELECT CASE WHEN regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', '') = '' THEN NULL WHEN regexp_matches(regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)(\.[0-9]+)?$') THEN regexp_extract(regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)', 1) ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '(\.0)+$', ''), '^0+([0-9])', '\1') END AS n)) AS cchrom) c
), sites AS (
  SELECT id,
    CASE WHEN chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL THEN chrom END AS chrom,
    CASE WHEN chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL THEN pos END AS pos,
    CASE WHEN chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL THEN ref END AS ref,
    CASE WHEN chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL THEN alt END AS alt
  FROM vs
), recs_l AS (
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
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chrom, pos, ref, alt ORDER BY line_no DESC) AS rk
    FROM (SELECT g.* REPLACE (c.cchrom AS chrom) FROM st g, LATERAL (SELECT (SELECT CASE WHEN upper(n) IN ('M','MT','MTDNA','MITO') OR n = '12920' THEN 'MT' WHEN upper(n) IN ('X','Y') THEN upper(n) WHEN n = '23' THEN 'X' WHEN n = '24' THEN 'Y' ELSE n END FROM (SELECT CASE WHEN regexp_replace(regexp_replace(g.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', '') = '' THEN NULL WHEN regexp_matches(regexp_replace(regexp_replace(g.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)(\.[0-9]+)?$') THEN regexp_extract(regexp_replace(regexp_replace(g.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)', 1) ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(g.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '(\.0)+$', ''), '^0+([0-9])', '\1') END AS n)) AS cchrom) c)) WHERE rk = 1
)
SELECT v.id, coalesce(v.qual, g.qual) AS qual, coalesce(v.filter, g.filter) AS filter,
  coalesce(v.variant_type, g.variant_type) AS variant_type, coalesce(v.clinvar_id, g.variant) AS clinvar_id
FROM variants v JOIN sites s ON s.id = v.id
LEFT JOIN staging g ON g.chrom = s.chrom AND g.pos = s.pos AND g.ref = s.ref AND g.alt = s.alt
