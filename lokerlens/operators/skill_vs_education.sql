-- Mentions per skill and education level.
SELECT skill, CAST(count(*) FILTER (WHERE education_min = 'Apa Saja') AS BIGINT) AS apa_saja, CAST(count(*) FILTER (WHERE education_min = 'SD') AS BIGINT) AS sd, CAST(count(*) FILTER (WHERE education_min = 'SMA/SMK') AS BIGINT) AS sma_smk, CAST(count(*) FILTER (WHERE education_min = 'D3') AS BIGINT) AS d3, CAST(count(*) FILTER (WHERE education_min = 'S1') AS BIGINT) AS s1, CAST(count(*) FILTER (WHERE education_min = 'S2') AS BIGINT) AS s2, CAST(count(*) FILTER (WHERE education_min = 'Unknown') AS BIGINT) AS unknown, CAST(count(*) AS BIGINT) AS total FROM skill_mentions_rows GROUP BY skill
