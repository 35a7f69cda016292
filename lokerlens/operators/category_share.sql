-- Share of each experience group, Unknown removed.
SELECT value, count, 100.0 * count / sum(count) OVER () AS pct FROM (
  SELECT experience_group AS value, CAST(count(*) AS BIGINT) AS count
  FROM cleaned_postings WHERE experience_group <> 'Unknown' GROUP BY experience_group)
