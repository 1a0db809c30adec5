-- Patients that share a national id, with the columns their group differs in.
WITH g AS (
  SELECT national_id, count(*) AS group_size, min(patient_id) AS first_patient_id,
    list_filter([
      CASE WHEN count(DISTINCT coalesce(first_name, chr(0))) > 1 THEN 'first_name' END,
      CASE WHEN count(DISTINCT coalesce(last_name, chr(0))) > 1 THEN 'last_name' END,
      CASE WHEN count(DISTINCT coalesce(CAST(birth_date AS VARCHAR), '')) > 1 THEN 'birth_date' END,
      CASE WHEN count(DISTINCT coalesce(sex, chr(0))) > 1 THEN 'sex' END,
      CASE WHEN count(DISTINCT coalesce(insurer, chr(0))) > 1 THEN 'insurer' END,
      CASE WHEN count(DISTINCT coalesce(nationality, chr(0))) > 1 THEN 'nationality' END,
      CASE WHEN count(DISTINCT coalesce(vital_status, chr(0))) > 1 THEN 'vital_status' END,
      CASE WHEN count(DISTINCT coalesce(CAST(death_date AS VARCHAR), '')) > 1 THEN 'death_date' END,
      CASE WHEN count(DISTINCT coalesce(death_cause, chr(0))) > 1 THEN 'death_cause' END,
      CASE WHEN count(DISTINCT coalesce(CAST(address_id AS VARCHAR), '')) > 1 THEN 'address_id' END
    ], lambda c: c IS NOT NULL) AS differing_columns
  FROM patients GROUP BY national_id HAVING count(*) > 1
)
SELECT p.patient_id, p.national_id, p.first_name, p.last_name, p.birth_date, p.sex, p.insurer, p.nationality,
  p.vital_status, p.death_date, p.death_cause, p.address_id, g.group_size, g.first_patient_id, g.differing_columns
FROM patients p JOIN g ON g.national_id = p.national_id
