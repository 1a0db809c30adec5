-- First export row per national id and collection date, with the patient id.
WITH ordered AS (SELECT *, row_number() OVER (PARTITION BY national_id, collected_on ORDER BY export_file, row_no) AS rk
  FROM lab_exports WHERE national_id IS NOT NULL), first AS (SELECT * FROM ordered WHERE rk = 1)
SELECT f.national_id, f.collected_on, f.sample_type, f.collected_at,
  (SELECT min(patient_id) FROM patients p WHERE p.national_id = f.national_id) AS patient_id
FROM first f
