-- Variants with tumour types, samples and location significance.
SELECT s.sample_id, v.id, v.description, v.chrom, v.pos, v.ref, v.alt, vt.tumor_name, vt.icd10,
  s.sample_type, s.collected_on, vl.allele_fraction, vl.significance
FROM variants v
LEFT JOIN variant_tumors vt ON vt.id = v.id
LEFT JOIN (SELECT vr.id, s.sample_id, s.sample_type, s.collected_on FROM variant_reports vr
           LEFT JOIN reports r ON r.report_id = vr.report_id
           LEFT JOIN samples s ON s.sample_id = r.sample_id) s ON s.id = v.id
LEFT JOIN variant_locations vl ON vl.id = v.id
ORDER BY s.sample_id NULLS FIRST, v.id
