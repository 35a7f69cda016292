-- Headline figures of the cleaned table.
SELECT CAST(count(*) AS BIGINT) AS total_postings,
  CAST(count(DISTINCT company_name) AS BIGINT) AS total_companies,
  avg(salary_avg_numeric) / 1000000.0 AS avg_salary_millions,
  CAST(count(DISTINCT source_platform) AS BIGINT) AS platforms
FROM cleaned_postings
