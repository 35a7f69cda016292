-- Frequency of each education_req value (null counted).
SELECT education_req AS value, CAST(count(*) AS BIGINT) AS count FROM cleaned_postings GROUP BY education_req
