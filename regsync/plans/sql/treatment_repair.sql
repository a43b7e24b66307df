-- Treatment dates with month/year widened to the month's first or last day (February 28).
WITH e AS (SELECT DISTINCT treatmentid, startdate, enddate FROM treatment_episodes),
p AS (
  SELECT *,
    CASE WHEN length(coalesce(split_part(startdate, '/', 1), '')) < 2 THEN '0' || coalesce(split_part(startdate, '/', 1), '') ELSE split_part(startdate, '/', 1) END AS sm,
    coalesce(split_part(startdate, '/', 2), '') AS sy,
    CASE WHEN length(coalesce(split_part(enddate, '/', 1), '')) < 2 THEN '0' || coalesce(split_part(enddate, '/', 1), '') ELSE split_part(enddate, '/', 1) END AS em,
    coalesce(split_part(enddate, '/', 2), '') AS ey
  FROM e
)
SELECT treatmentid, startdate, enddate,
  CASE WHEN regexp_matches(startdate, '\d{4}-\d{2}-\d{2}') THEN startdate
       WHEN contains(startdate, '/') THEN sy || '-' || sm || '-01' ELSE startdate END AS start_repaired,
  CASE WHEN regexp_matches(enddate, '\d{4}-\d{2}-\d{2}') THEN enddate
       WHEN contains(enddate, '/') THEN ey || '-' || em || '-' || CASE em
         WHEN '01' THEN '31' WHEN '02' THEN '28' WHEN '03' THEN '31' WHEN '04' THEN '30'
         WHEN '05' THEN '31' WHEN '06' THEN '30' WHEN '07' THEN '31' WHEN '08' THEN '31'
         WHEN '09' THEN '30' WHEN '10' THEN '31' WHEN '11' THEN '30' WHEN '12' THEN '31' ELSE '' END
       ELSE enddate END AS end_repaired
FROM p
