-- Partner birth dates from M/D/YY (69-99 in the 1900s) or yyyy-MM-dd; anything else is NULL.
WITH l AS (SELECT DISTINCT file_name, line_no, dob, trim(dob) AS t FROM partner_subject_feed),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{2}$') THEN
           CASE WHEN CAST(regexp_extract(t, '(\d{2})$', 1) AS INTEGER) >= 69
                THEN 1900 ELSE 2000 END + CAST(regexp_extract(t, '(\d{2})$', 1) AS INTEGER)
         WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN CAST(substr(t, 1, 4) AS INTEGER) END AS y,
    CASE WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{2}$') THEN CAST(split_part(t, '/', 1) AS INTEGER)
         WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN CAST(substr(t, 6, 2) AS INTEGER) END AS m,
    CASE WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{2}$') THEN CAST(split_part(t, '/', 2) AS INTEGER)
         WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN CAST(substr(t, 9, 2) AS INTEGER) END AS d
  FROM l
)
SELECT file_name, line_no, dob,
  CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
       THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS dob_date
FROM p
