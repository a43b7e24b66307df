-- Cohort members per normalised disease course at their latest visit, with mean age and EDSS.
WITH v AS (
  SELECT DISTINCT c.subjectid, v.visitid, v.examdate, v.diseasecourse, v.ageatexam
  FROM (SELECT DISTINCT subjectid FROM cohort_members) c
  JOIN clinic_visits v ON v.subjectid = c.subjectid WHERE v.examdate IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subjectid ORDER BY examdate DESC, visitid DESC) AS rn FROM v
), latest AS (
  SELECT r.*, (SELECT max(t.actualedss) FROM visit_tests t WHERE t.visitid = r.visitid) AS edss,
         upper(regexp_replace(r.diseasecourse, '^\s+|\s+$', '', 'g')) AS cleaned
  FROM ranked r WHERE rn = 1
)
SELECT CASE WHEN cleaned IS NULL OR cleaned = '' THEN 'UNKNOWN' ELSE cleaned END AS course,
       CAST(count(*) AS BIGINT) AS subjects, avg(ageatexam) AS mean_age,
       CAST(avg(edss) AS DOUBLE) AS mean_edss
FROM latest GROUP BY 1
