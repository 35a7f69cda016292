-- The ten most frequent titles.
SELECT CAST(row_number() OVER (ORDER BY count DESC, job_title) AS INTEGER) AS rank, job_title, count FROM (
  SELECT job_title, CAST(count(*) AS BIGINT) AS count FROM cleaned_postings WHERE job_title IS NOT NULL GROUP BY job_title)
QUALIFY rank <= 10
