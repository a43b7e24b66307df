-- Each cohort member's distinct relapses, overall and within five years of onset.
WITH m AS (SELECT DISTINCT subjectid FROM cohort_members),
o AS (SELECT subjectid, min(onsetyear) AS onset_year FROM subject_profile GROUP BY subjectid)
SELECT m.subjectid, o.onset_year,
       CAST(count(DISTINCT r.attackid) AS BIGINT) AS relapses_total,
       CASE WHEN o.onset_year IS NULL THEN NULL ELSE CAST(count(DISTINCT CASE
         WHEN r.attackyr BETWEEN o.onset_year AND o.onset_year + 5 THEN r.attackid END) AS BIGINT) END
         AS relapses_onset_to_year_5
FROM m LEFT JOIN o USING (subjectid) LEFT JOIN relapses r ON r.subjectid = m.subjectid
GROUP BY m.subjectid, o.onset_year
