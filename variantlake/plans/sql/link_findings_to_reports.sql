-- New distinct variant-report pairs from lab findings.
SELECT DISTINCT v.id, r.report_id
FROM lab_exports e
JOIN variants v ON v.description = e.description
JOIN patients p ON p.national_id = e.national_id
JOIN samples s ON s.patient_id = p.patient_id
JOIN reports r ON r.sample_id = s.sample_id
WHERE e.national_id IS NOT NULL AND e.description IS NOT NULL
EXCEPT
SELECT id, report_id FROM variant_reports
