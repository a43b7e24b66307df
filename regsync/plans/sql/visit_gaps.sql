-- Each subject's dated visits numbered in time order with days since the previous visit.
WITH v AS (SELECT DISTINCT visitid, subjectid, examdate FROM clinic_visits WHERE examdate IS NOT NULL)
SELECT visitid, subjectid, examdate,
       CAST(row_number() OVER (PARTITION BY subjectid ORDER BY examdate, visitid) AS INTEGER) AS visit_number,
       CAST(examdate - lag(examdate) OVER (PARTITION BY subjectid ORDER BY examdate, visitid) AS INTEGER) AS gap_days
FROM v
