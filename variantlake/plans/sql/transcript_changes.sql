-- Versioned transcript change of each distinct description.
WITH d AS (SELECT DISTINCT description FROM variants WHERE description IS NOT NULL)
SELECT description, coalesce(
  CASE WHEN regexp_extract(description, '(^|\s)(N[MR]_[0-9]+\.[0-9]+)\([A-Za-z0-9._-]+\):([cn]\.[^ ]+)', 2) <> ''
    THEN regexp_extract(description, '(^|\s)(N[MR]_[0-9]+\.[0-9]+)\([A-Za-z0-9._-]+\):([cn]\.[^ ]+)', 2) || ':' ||
         regexp_extract(description, '(^|\s)(N[MR]_[0-9]+\.[0-9]+)\([A-Za-z0-9._-]+\):([cn]\.[^ ]+)', 3) END,
  CASE WHEN regexp_extract(description, '(^|\s)(N[MR]_[0-9]+\.[0-9]+):(c\.[^ ]+)', 2) <> ''
    THEN regexp_extract(description, '(^|\s)(N[MR]_[0-9]+\.[0-9]+):(c\.[^ ]+)', 2) || ':' ||
         regexp_extract(description, '(^|\s)(N[MR]_[0-9]+\.[0-9]+):(c\.[^ ]+)', 3) END) AS tx_change
FROM d
