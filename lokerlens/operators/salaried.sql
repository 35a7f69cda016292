-- Cleaned postings with a salary, in millions too.
SELECT seq, source_platform, experience_group, education_min, salary_avg_numeric,
  salary_avg_numeric / 1000000.0 AS salary_millions
FROM cleaned_postings WHERE salary_avg_numeric IS NOT NULL
