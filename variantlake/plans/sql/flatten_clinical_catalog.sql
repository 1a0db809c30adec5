-- Clinical catalogue lines parsed into typed records.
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
)
SELECT line_no, chrom, pos, vcf_id, ref, alt, qual, filter, info FROM recs
