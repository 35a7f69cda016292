-- Header CSV written and read back: the appended postings, with whole-cell
-- pandas missing markers nulled.
SELECT seq, CASE WHEN job_title IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE job_title END AS job_title, CASE WHEN company_name IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE company_name END AS company_name, CASE WHEN location IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE location END AS location, CASE WHEN job_type IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE job_type END AS job_type, CASE WHEN experience_level IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE experience_level END AS experience_level, CASE WHEN education_req IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE education_req END AS education_req, CASE WHEN salary_range IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE salary_range END AS salary_range, CASE WHEN job_requirements IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE job_requirements END AS job_requirements, CASE WHEN job_responsibilities IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE job_responsibilities END AS job_responsibilities, CASE WHEN posted_date IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE posted_date END AS posted_date, CASE WHEN source_platform IN ('NA', 'N/A', 'NULL', 'null', 'n/a', '#N/A', 'NaN', 'nan', '') THEN NULL ELSE source_platform END AS source_platform
FROM tagged_postings
