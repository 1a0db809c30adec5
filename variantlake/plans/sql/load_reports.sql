-- First export row per national id and analysis type, for every sample of the patient.
WITH ordered AS (SELECT *, row_number() OVER (PARTITION BY national_id, analysis_type ORDER BY export_file, row_no) AS rk
  FROM lab_exports WHERE national_id IS NOT NULL), first AS (SELECT * FROM ordered WHERE rk = 1),
ps AS (SELECT DISTINCT p.national_id, s.sample_id FROM patients p JOIN samples s ON s.patient_id = p.patient_id)
SELECT f.national_id, f.analysis_type, f.lab, ps.sample_id FROM first f LEFT JOIN ps ON ps.national_id = f.national_id
