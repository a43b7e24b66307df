-- For each cohort member, which records exist and how many.
WITH m AS (SELECT DISTINCT subjectid FROM cohort_members)
SELECT m.subjectid,
  EXISTS (SELECT 1 FROM subject_aliases a WHERE a.subjectid = m.subjectid AND a.alias_type = 'EPIC' AND a.alias_term1 IS NOT NULL) AS has_epic,
  EXISTS (SELECT 1 FROM subject_phi p WHERE p.subjectid = m.subjectid) AS has_phi,
  EXISTS (SELECT 1 FROM subject_profile p WHERE p.subjectid = m.subjectid) AS has_profile,
  CAST((SELECT count(DISTINCT visitid) FROM clinic_visits v WHERE v.subjectid = m.subjectid) AS BIGINT) AS visits,
  CAST((SELECT count(DISTINCT attackid) FROM relapses r WHERE r.subjectid = m.subjectid) AS BIGINT) AS relapses,
  CAST((SELECT count(DISTINCT treatmentid) FROM treatment_episodes t WHERE t.subjectid = m.subjectid) AS BIGINT) AS treatments
FROM m
