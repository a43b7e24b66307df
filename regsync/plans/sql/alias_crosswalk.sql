-- Each cohort member's EPIC, MRI and MRN identifiers with lenient role matching.
WITH m AS (SELECT DISTINCT subjectid FROM cohort_members),
a AS (SELECT subjectid, upper(rtrim(alias_type)) AS role, rtrim(alias_term1) AS term
      FROM subject_aliases WHERE alias_term1 IS NOT NULL),
g AS (SELECT subjectid,
        min(term) FILTER (WHERE role = 'EPIC') AS epic_term,
        count(DISTINCT term) FILTER (WHERE role = 'EPIC') AS epic_count,
        min(term) FILTER (WHERE role = 'MRI') AS mri_ms_id,
        min(term) FILTER (WHERE role = 'MRN') AS patient_identifier
      FROM a GROUP BY subjectid)
SELECT m.subjectid, g.epic_term, CAST(coalesce(g.epic_count, 0) AS BIGINT) AS epic_count,
       right(g.epic_term, 4) AS external_identifier, g.mri_ms_id, g.patient_identifier
FROM m LEFT JOIN g USING (subjectid)
