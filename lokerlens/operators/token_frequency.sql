-- Every token occurrence counted.
SELECT token, CAST(count(*) AS BIGINT) AS count FROM token_rows GROUP BY token
