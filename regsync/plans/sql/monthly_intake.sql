-- Visits and subjects entered per calendar month.
SELECT CAST(date_trunc('month', entered_at) AS DATE) AS month,
       CAST(count(DISTINCT visitid) AS BIGINT) AS visits, CAST(count(DISTINCT subjectid) AS BIGINT) AS subjects
FROM clinic_visits GROUP BY 1
