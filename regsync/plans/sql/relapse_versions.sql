-- Relapses recorded in more than one version, with first and last entry times.
WITH versions AS (
  SELECT DISTINCT attackid, subjectid, attackyr, attackmo, attackdy, "on", onside, cer, ltm, cog, bs,
                  sc, lts, unk, steroids, fullyrecovered FROM relapses
), n AS (SELECT attackid, count(*) AS versions FROM versions GROUP BY attackid HAVING count(*) >= 2)
SELECT n.attackid, CAST(n.versions AS BIGINT) AS versions, min(r.entered_at) AS first_entered,
       max(r.entered_at) AS last_entered, arg_max(r.fullyrecovered, r.entered_at) AS latest_fullyrecovered
FROM n JOIN relapses r USING (attackid) GROUP BY n.attackid, n.versions
