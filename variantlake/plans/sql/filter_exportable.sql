-- Variants with a complete single-base SNV site.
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
)
SELECT id, chrom, pos, ref, alt FROM sites
WHERE chrom IS NOT NULL AND ref IN ('A','C','G','T') AND alt IN ('A','C','G','T')
