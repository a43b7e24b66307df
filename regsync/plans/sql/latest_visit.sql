-- Each cohort member's most recent dated visit with its course and greatest EDSS.
WITH v AS (
  SELECT DISTINCT c.subjectid, v.visitid, v.examdate, v.diseasecourse, v.ageatexam
  FROM (SELECT DISTINCT subjectid FROM cohort_members) c
  JOIN clinic_visits v ON v.subjectid = c.subjectid WHERE v.examdate IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subjectid ORDER BY examdate DESC, visitid DESC) AS rn FROM v
)
SELECT r.subjectid, r.visitid, r.examdate, r.diseasecourse, r.ageatexam,
       CAST((SELECT max(t.actualedss) FROM visit_tests t WHERE t.visitid = r.visitid) AS DECIMAL(3,1)) AS edss
FROM ranked r WHERE rn = 1
