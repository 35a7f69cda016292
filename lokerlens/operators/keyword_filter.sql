-- Karir.com postings mentioning 'admin' in five fields.
SELECT * FROM karir_postings
WHERE contains(lower(coalesce(job_title, '') || ' ' || coalesce(company_name, '') || ' ' || coalesce(location, '') || ' ' || coalesce(job_requirements, '') || ' ' || coalesce(job_responsibilities, '')), 'admin')
