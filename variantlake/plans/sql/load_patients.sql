-- Patients of the lab exports: known ones kept, new ones numbered.
WITH ordered AS (SELECT *, row_number() OVER (PARTITION BY national_id ORDER BY export_file, row_no) AS rk
  FROM lab_exports WHERE national_id IS NOT NULL), first AS (SELECT * FROM ordered WHERE rk = 1),
addr AS (SELECT neighborhood, city, province, min(address_id) AS address_id FROM addresses GROUP BY ALL),
known AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY national_id ORDER BY patient_id) AS k FROM patients) WHERE k = 1),
new AS (
  SELECT f.*, a.address_id FROM first f
  LEFT JOIN addr a ON a.neighborhood IS NOT DISTINCT FROM f.neighborhood AND a.city IS NOT DISTINCT FROM f.city
    AND a.province IS NOT DISTINCT FROM f.province
  WHERE f.national_id NOT IN (SELECT national_id FROM patients)
)
SELECT k.patient_id, k.national_id, k.first_name, k.last_name, CAST(k.birth_date AS VARCHAR) AS birth_date, k.sex, k.insurer,
  k.address_id, false AS is_new
FROM known k WHERE k.national_id IN (SELECT national_id FROM first)
UNION ALL
SELECT (SELECT max(patient_id) FROM patients) + row_number() OVER (ORDER BY national_id), national_id, first_name, last_name,
  birth_date, sex, insurer, address_id, true FROM new
