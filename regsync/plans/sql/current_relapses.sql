-- The latest entered version of every relapse.
SELECT DISTINCT ON (attackid) * FROM relapses ORDER BY attackid, entered_at DESC
