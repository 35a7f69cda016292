-- First row of each group of rows equal in all eleven raw fields.
SELECT source_table, seq, job_title, company_name, location, job_type, experience_level, education_req, salary_range, job_requirements, job_responsibilities, posted_date, source_platform FROM tagged_postings
QUALIFY row_number() OVER (PARTITION BY job_title, company_name, location, job_type, experience_level, education_req, salary_range, job_requirements, job_responsibilities, posted_date, source_platform ORDER BY table_order, seq) = 1
