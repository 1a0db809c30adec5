-- Variants left-joined to clinical catalogue records on the canonical site.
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
), crecs AS (
  SELECT r.* REPLACE (c.cchrom AS chrom) FROM recs r, LATERAL (SELECT (SELECT CASE WHEN upper(n) IN ('M','MT','MTDNA','MITO') OR n = '12920' THEN 'MT' WHEN upper(n) IN ('X','Y') THEN upper(n) WHEN n = '23' THEN 'X' WHEN n = '24' THEN 'Y' ELSE n END FROM (SELECT CASE WHEN regexp_replace(regexp_replace(r.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', '') = '' THEN NULL WHEN regexp_matches(regexp_replace(regexp_replace(r.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)(\.[0-9]+)?$') THEN regexp_extract(regexp_replace(regexp_replace(r.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)', 1) ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(r.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '(\.0)+$', ''), '^0+([0-9])', '\1') END AS n)) AS cchrom) c
)
SELECT s.id, s.chrom, s.pos, s.ref, s.alt, r.info, r.vcf_id AS cat_vcf_id, r.info IS NOT NULL AS clinvar_match
FROM sites s LEFT JOIN crecs r ON r.chrom = s.chrom AND r.pos = s.pos AND r.ref = s.ref AND r.alt = s.alt
