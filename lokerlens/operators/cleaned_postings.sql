-- The cleaned postings: exact repeats of the raw eleven fields dropped
-- (first in table then seq order), then the derived view of the survivors.
SELECT d.* EXCLUDE (source_table, table_order)
FROM derived_postings d
JOIN (
  SELECT source_table, seq FROM tagged_postings
  QUALIFY row_number() OVER (
    PARTITION BY job_title, company_name, location, job_type, experience_level, education_req,
      salary_range, job_requirements, job_responsibilities, posted_date, source_platform
    ORDER BY table_order, seq) = 1
) k USING (source_table, seq)
