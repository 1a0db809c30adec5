-- Variants with whole-cell null spellings nulled and source set.
SELECT id,
  CASE WHEN description IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE description END AS description,
  CASE WHEN change_type IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE change_type END AS change_type,
  CASE WHEN note IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE note END AS note,
  CASE WHEN clinvar_id IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE clinvar_id END AS clinvar_id,
  CASE WHEN chrom IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE chrom END AS chrom,
  CASE WHEN ref IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE ref END AS ref,
  CASE WHEN alt IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE alt END AS alt,
  CASE WHEN filter IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE filter END AS filter,
  CASE WHEN variant_type IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE variant_type END AS variant_type,
  'BD' AS source
FROM variants
