-- For each dated visit, the subject's latest relapse on or before the exam date.
WITH v AS (SELECT DISTINCT visitid, subjectid, examdate FROM clinic_visits WHERE examdate IS NOT NULL),
r AS (
  SELECT DISTINCT subjectid, attackid,
         TRY_CAST(printf('%04d-%02d-%02d', attackyr, attackmo, coalesce(attackdy, 1)) AS DATE) AS d
  FROM relapses
  WHERE attackyr IS NOT NULL AND attackmo IS NOT NULL AND attackyr >= 1 AND attackyr <= 9999
    AND attackmo BETWEEN 1 AND 12 AND coalesce(attackdy, 1) BETWEEN 1 AND 31
), best AS (
  SELECT v.visitid, v.subjectid, v.examdate, max({'d': r.d, 'a': r.attackid}) AS b
  FROM v LEFT JOIN r ON r.subjectid = v.subjectid AND r.d IS NOT NULL AND r.d <= v.examdate
  GROUP BY v.visitid, v.subjectid, v.examdate
)
SELECT visitid, subjectid, b.a AS attackid, b.d AS relapse_date,
       CAST(examdate - b.d AS INTEGER) AS days_since
FROM best
