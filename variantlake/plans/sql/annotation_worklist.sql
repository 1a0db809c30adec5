-- Distinct descriptions cut at the first space.
SELECT DISTINCT split_part(description, ' ', 1) AS entry FROM variants WHERE description IS NOT NULL
