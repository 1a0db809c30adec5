-- One staging row per catalogue site, the record latest in the file winning.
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
)
SELECT chrom, pos, ref, alt, qual, filter, variant_type, source, variant FROM staging
