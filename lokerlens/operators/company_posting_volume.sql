-- Postings per platform and company with the share of the platform.
SELECT source_platform, company_name, postings,
  postings / sum(postings) OVER (PARTITION BY source_platform) AS share
FROM (SELECT source_platform, company_name, CAST(count(*) AS BIGINT) AS postings
      FROM cleaned_postings WHERE company_name IS NOT NULL GROUP BY ALL)
