-- Annualised relapse rate between each subject's first and last dated visit.
WITH span AS (
  SELECT subjectid, min(examdate) AS first_visit, max(examdate) AS last_visit
  FROM clinic_visits WHERE examdate IS NOT NULL GROUP BY subjectid
), counted AS (
  SELECT s.subjectid, count(DISTINCT r.attackid) AS relapses
  FROM span s LEFT JOIN relapses r
    ON r.subjectid = s.subjectid AND r.attackyr BETWEEN year(s.first_visit) AND year(s.last_visit)
  GROUP BY s.subjectid
)
SELECT s.subjectid, s.first_visit, s.last_visit,
       (s.last_visit - s.first_visit) / 365.25 AS followup_years,
       CAST(c.relapses AS BIGINT) AS relapses,
       CASE WHEN s.last_visit = s.first_visit THEN NULL
            ELSE c.relapses / ((s.last_visit - s.first_visit) / 365.25) END AS arr
FROM span s JOIN counted c USING (subjectid)
