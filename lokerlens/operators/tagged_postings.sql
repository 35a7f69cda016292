-- The three postings tables appended, tagged with their name and append rank.
SELECT source_table, table_order, seq, job_title, company_name, location, job_type, experience_level, education_req, salary_range, job_requirements, job_responsibilities, posted_date, source_platform
FROM (
  SELECT 'glints_postings' AS source_table, 0 AS table_order, * FROM glints_postings
  UNION ALL SELECT 'linkedin_postings', 1, * FROM linkedin_postings
  UNION ALL SELECT 'karir_postings', 2, * FROM karir_postings
) t
