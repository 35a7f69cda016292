-- Quartiles (linear interpolation), whiskers within 1.5 IQR and outliers of
-- salary in millions per experience group of the four.
WITH v AS (
  SELECT experience_group, salary_avg_numeric / 1000000.0 AS v FROM cleaned_postings
  WHERE salary_avg_numeric IS NOT NULL
    AND experience_group IN ('Fresh Graduate', 'Junior', 'Mid', 'Senior')),
q AS (
  SELECT experience_group, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3, count(*) AS n
  FROM v GROUP BY experience_group)
SELECT q.experience_group, q.q1, q.median, q.q3,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  CAST(count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers,
  CAST(q.n AS BIGINT) AS n
FROM q JOIN v USING (experience_group)
GROUP BY q.experience_group, q.q1, q.median, q.q3, q.n
