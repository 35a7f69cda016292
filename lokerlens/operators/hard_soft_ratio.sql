-- Hard and soft mentions per experience group.
SELECT experience_group, h AS hard_skill, s AS soft_skill, h + s AS total,
  round_even(100.0 * h / (h + s), 1) AS hard_pct, round_even(100.0 * s / (h + s), 1) AS soft_pct
FROM (SELECT experience_group,
        CAST(count(*) FILTER (WHERE skill_type = 'Hard Skill') AS BIGINT) AS h,
        CAST(count(*) FILTER (WHERE skill_type = 'Soft Skill') AS BIGINT) AS s
      FROM skill_mentions_rows GROUP BY experience_group)
