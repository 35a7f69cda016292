-- Twenty equal-width bins of salary in millions (lo <= v < hi, the last bin
-- also holds the maximum), with the overall mean and median on every row.
WITH v AS (
  SELECT salary_avg_numeric / 1000000.0 AS v FROM cleaned_postings
  WHERE salary_avg_numeric IS NOT NULL),
s AS (SELECT min(v) AS lo0, max(v) AS hi0, avg(v) AS mean, median(v) AS med, count(*) AS n FROM v),
r AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS m,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS mx, mean, med, n
  FROM s WHERE n > 0),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
e AS (
  SELECT b.bin, r.m + b.bin * ((r.mx - r.m) / 20.0) AS lo,
         r.m + (b.bin + 1) * ((r.mx - r.m) / 20.0) AS hi, r.mean, r.med
  FROM b, r)
SELECT e.bin, e.lo, e.hi,
  CAST((SELECT count(*) FROM v WHERE v.v >= e.lo AND (v.v < e.hi OR e.bin = 19)) AS BIGINT) AS count,
  e.mean AS mean_millions, e.med AS median_millions
FROM e
