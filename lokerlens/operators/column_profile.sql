-- Nulls per column, rows and duplicate rows of the cleaned table.
WITH n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE seq IS NULL) AS n0, count(*) FILTER (WHERE job_title IS NULL) AS n1, count(*) FILTER (WHERE company_name IS NULL) AS n2, count(*) FILTER (WHERE location IS NULL) AS n3, count(*) FILTER (WHERE job_type IS NULL) AS n4, count(*) FILTER (WHERE experience_level IS NULL) AS n5, count(*) FILTER (WHERE education_req IS NULL) AS n6, count(*) FILTER (WHERE salary_range IS NULL) AS n7, count(*) FILTER (WHERE job_requirements IS NULL) AS n8, count(*) FILTER (WHERE job_responsibilities IS NULL) AS n9, count(*) FILTER (WHERE posted_date IS NULL) AS n10, count(*) FILTER (WHERE source_platform IS NULL) AS n11, count(*) FILTER (WHERE education_min IS NULL) AS n12, count(*) FILTER (WHERE salary_avg_numeric IS NULL) AS n13, count(*) FILTER (WHERE experience_group IS NULL) AS n14, count(*) FILTER (WHERE req_sales IS NULL) AS n15, count(*) FILTER (WHERE req_excel_office IS NULL) AS n16, count(*) FILTER (WHERE req_komunikasi IS NULL) AS n17, count(*) FILTER (WHERE req_english IS NULL) AS n18 FROM cleaned_postings),
d AS (SELECT coalesce(sum(c - 1), 0) AS dups FROM (SELECT count(*) AS c FROM cleaned_postings GROUP BY job_title, company_name, location, job_type, experience_level, education_req, salary_range, job_requirements, job_responsibilities, posted_date, source_platform, education_min, salary_avg_numeric, experience_group, req_sales, req_excel_office, req_komunikasi, req_english))
SELECT 'seq' AS column_name, CAST(n0 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'job_title' AS column_name, CAST(n1 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'company_name' AS column_name, CAST(n2 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'location' AS column_name, CAST(n3 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'job_type' AS column_name, CAST(n4 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'experience_level' AS column_name, CAST(n5 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'education_req' AS column_name, CAST(n6 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'salary_range' AS column_name, CAST(n7 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'job_requirements' AS column_name, CAST(n8 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'job_responsibilities' AS column_name, CAST(n9 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'posted_date' AS column_name, CAST(n10 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'source_platform' AS column_name, CAST(n11 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'education_min' AS column_name, CAST(n12 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'salary_avg_numeric' AS column_name, CAST(n13 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'experience_group' AS column_name, CAST(n14 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'req_sales' AS column_name, CAST(n15 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'req_excel_office' AS column_name, CAST(n16 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'req_komunikasi' AS column_name, CAST(n17 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
UNION ALL
SELECT 'req_english' AS column_name, CAST(n18 AS BIGINT) AS null_count, CAST(rows AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS duplicate_rows FROM n, d
