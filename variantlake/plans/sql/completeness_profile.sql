-- Nulls and percent complete per lab export column, with a repair hint.
WITH n AS (
  SELECT
  count(*) - count(export_file) AS export_file,
  count(*) - count(row_no) AS row_no,
  count(*) - count(exported_at) AS exported_at,
  count(*) - count(national_id) AS national_id,
  count(*) - count(first_name) AS first_name,
  count(*) - count(last_name) AS last_name,
  count(*) - count(birth_date) AS birth_date,
  count(*) - count(sex) AS sex,
  count(*) - count(age) AS age,
  count(*) - count(insurer) AS insurer,
  count(*) - count(nationality) AS nationality,
  count(*) - count(vital_status) AS vital_status,
  count(*) - count(death_date) AS death_date,
  count(*) - count(death_cause) AS death_cause,
  count(*) - count(neighborhood) AS neighborhood,
  count(*) - count(city) AS city,
  count(*) - count(province) AS province,
  count(*) - count(sample_type) AS sample_type,
  count(*) - count(collected_on) AS collected_on,
  count(*) - count(collected_at) AS collected_at,
  count(*) - count(lab) AS lab,
  count(*) - count(analysis_type) AS analysis_type,
  count(*) - count(tumor_type) AS tumor_type,
  count(*) - count(description) AS description,
  count(*) - count(lab_note) AS lab_note
  FROM lab_exports
), t AS (SELECT count(*) AS total FROM lab_exports),
u AS (UNPIVOT n ON COLUMNS(*) INTO NAME column_name VALUE null_count),
p AS (
  SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
    CAST(round(CAST(100.0 * (total - null_count) / total AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct_complete
  FROM u, t
)
SELECT column_name, null_count, pct_complete,
  CASE WHEN column_name IN ('sex', 'age') THEN 'sex or age'
       WHEN column_name = 'neighborhood' THEN 'neighbourhood'
       WHEN column_name = 'sample_type' THEN 'sample type'
       WHEN pct_complete < 80 THEN 'low completeness' END AS hint
FROM p
ORDER BY pct_complete, column_name
