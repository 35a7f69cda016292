-- Ten most mentioned skills per education level.
SELECT education_min, CAST(row_number() OVER (PARTITION BY education_min ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, count FROM (
  SELECT education_min, skill, CAST(count(*) AS BIGINT) AS count FROM skill_mentions_rows WHERE education_min IN ('SMA/SMK', 'D3', 'S1', 'S2') GROUP BY ALL)
QUALIFY rank <= 10
