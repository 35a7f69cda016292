-- Six preview columns of every cleaned row.
SELECT job_title, company_name, location, salary_range, experience_level, education_min FROM cleaned_postings
