-- Mentions per skill and experience group.
SELECT skill, CAST(count(*) FILTER (WHERE experience_group = 'Fresh Graduate') AS BIGINT) AS fresh_graduate, CAST(count(*) FILTER (WHERE experience_group = 'Junior') AS BIGINT) AS junior, CAST(count(*) FILTER (WHERE experience_group = 'Mid') AS BIGINT) AS mid, CAST(count(*) FILTER (WHERE experience_group = 'Senior') AS BIGINT) AS senior, CAST(count(*) FILTER (WHERE experience_group = 'Unknown') AS BIGINT) AS unknown, CAST(count(*) AS BIGINT) AS total FROM skill_mentions_rows GROUP BY skill
