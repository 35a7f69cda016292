-- Cleaned postings per month of a valid posting date and platform.
SELECT substr(posted_date, 1, 7) AS month, source_platform, CAST(count(*) AS BIGINT) AS postings
FROM cleaned_postings
WHERE regexp_full_match(posted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(posted_date, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
