-- Salary per education level.
SELECT education_min, round_even(avg(salary_avg_numeric), 0) AS avg_salary,
  round_even(median(salary_avg_numeric), 0) AS median_salary,
  CAST(count(*) AS BIGINT) AS jumlah
FROM cleaned_postings WHERE salary_avg_numeric IS NOT NULL GROUP BY education_min
