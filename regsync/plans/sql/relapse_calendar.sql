-- Distinct relapses and subjects per year and month, yearly subtotals and a grand total.
SELECT CASE GROUPING(attackyr, attackmo) WHEN 0 THEN 'year_month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       attackyr AS year, attackmo AS month,
       CAST(count(DISTINCT attackid) AS BIGINT) AS relapses,
       CAST(count(DISTINCT subjectid) AS BIGINT) AS subjects
FROM relapses WHERE attackyr IS NOT NULL
GROUP BY ROLLUP (attackyr, attackmo)
