-- Header lines and the first 10000 records of the clinical catalogue.
WITH l AS (SELECT line_no, line FROM vcf_lines WHERE file_name = 'clinical_catalog.vcf'),
r AS (SELECT line_no, line, row_number() OVER (ORDER BY line_no) AS k FROM l
      WHERE NOT starts_with(line, '#') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> '')
SELECT line_no, line FROM l WHERE starts_with(line, '#') AND line_no < coalesce((SELECT min(line_no) FROM r), 9223372036854775807)
UNION ALL
SELECT line_no, line FROM r WHERE k <= 10000
