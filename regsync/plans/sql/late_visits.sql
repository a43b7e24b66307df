-- Visits keyed in more than 365 days after the exam.
SELECT DISTINCT visitid, subjectid, examdate, entered_at,
       CAST(CAST(entered_at AS DATE) - examdate AS INTEGER) AS lag_days
FROM clinic_visits
WHERE examdate IS NOT NULL AND CAST(entered_at AS DATE) - examdate > 365
