-- Gene symbol of each distinct description.
WITH d AS (SELECT DISTINCT description FROM variants WHERE description IS NOT NULL)
SELECT description, (SELECT CASE WHEN g IS NULL OR g = '' OR (starts_with(lower(g), 'chr') AND contains(g, ':')) THEN NULL ELSE g END FROM (SELECT trim(coalesce(nullif(regexp_extract(list_filter(regexp_extract_all(description, '\(([A-Za-z0-9._-]+)\)', 1), lambda t: NOT (starts_with(t, 'c.') OR starts_with(t, 'p.')))[1], '.*', 0), ''), nullif(regexp_extract(description, '^([A-Za-z0-9._-]+)\s*\(', 1), ''))) AS g)) AS gene FROM d
