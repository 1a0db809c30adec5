-- One row per variant x location link x report link, with null spellings removed.
WITH links AS (
  SELECT vr.id, vr.report_id, s.sample_type, a.neighborhood, a.city, a.province
  FROM variant_reports vr
  LEFT JOIN reports r ON r.report_id = vr.report_id
  LEFT JOIN samples s ON s.sample_id = r.sample_id
  LEFT JOIN patients p ON p.patient_id = s.patient_id
  LEFT JOIN addresses a ON a.address_id = p.address_id
), obs AS (
  SELECT v.id, v.description, v.change_type, v.note, v.clinvar_id,
         vl.chrom AS band_chrom, vl.arm, vl.allele_fraction,
         l.neighborhood, l.city, l.province, l.sample_type, l.report_id
  FROM variants v
  LEFT JOIN variant_locations vl ON vl.id = v.id
  LEFT JOIN links l ON l.id = v.id
)
SELECT id,
  CASE WHEN description IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE description END AS description,
  CASE WHEN change_type IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE change_type END AS change_type,
  CASE WHEN note IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE note END AS note,
  CASE WHEN clinvar_id IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE clinvar_id END AS clinvar_id,
  CASE WHEN band_chrom IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE band_chrom END AS band_chrom,
  CASE WHEN arm IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE arm END AS arm,
  allele_fraction,
  CASE WHEN neighborhood IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE neighborhood END AS neighborhood,
  CASE WHEN city IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE city END AS city,
  CASE WHEN province IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE province END AS province,
  CASE WHEN sample_type IN ('None','nan','NULL','NaN','N/A','NA') THEN NULL ELSE sample_type END AS sample_type,
  report_id,
  'BD' AS source
FROM obs
