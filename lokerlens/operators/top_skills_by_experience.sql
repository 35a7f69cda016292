-- Ten most mentioned skills per experience group.
SELECT experience_group, CAST(row_number() OVER (PARTITION BY experience_group ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, count FROM (
  SELECT experience_group, skill, CAST(count(*) AS BIGINT) AS count FROM skill_mentions_rows WHERE experience_group IN ('Fresh Graduate', 'Junior', 'Mid', 'Senior') GROUP BY ALL)
QUALIFY rank <= 10
