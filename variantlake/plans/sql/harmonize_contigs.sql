-- Raw and canonical contig per variant.
SELECT v.id, v.chrom AS chrom_raw, (SELECT CASE WHEN upper(n) IN ('M','MT','MTDNA','MITO') OR n = '12920' THEN 'MT' WHEN upper(n) IN ('X','Y') THEN upper(n) WHEN n = '23' THEN 'X' WHEN n = '24' THEN 'Y' ELSE n END FROM (SELECT CASE WHEN regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', '') = '' THEN NULL WHEN regexp_matches(regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)(\.[0-9]+)?$') THEN regexp_extract(regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '^(?i)NC_0*([0-9]+)', 1) ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(v.chrom, '^\s+|\s+$', '', 'g'), '^(?i)(chr)+', ''), '(\.0)+$', ''), '^0+([0-9])', '\1') END AS n)) AS chrom FROM variants v
