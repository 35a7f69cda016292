-- Every row of the three tables, trimmed, placeholders nulled.
SELECT source_table, seq, job_title, company_name, location, job_type, experience_level, education_req, salary_range, job_requirements, job_responsibilities, posted_date, source_platform FROM trimmed_postings
