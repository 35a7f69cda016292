-- First Glints listing item per job id; listing items of listing pages below status 400: one row per
-- element of props.pageProps.initialJobs.jobsInPage of the page's first
-- __NEXT_DATA__ script when it holds a JSON object.
WITH pages AS (
  SELECT fetch_seq,
    trim(regexp_extract(body, '(?s)<script\b[^>]*id\s*=\s*["'']__NEXT_DATA__["''][^>]*>(.*?)</script\s*>', 1), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS payload
  FROM fetches
  WHERE source = 'glints' AND kind = 'listing' AND status < 400 AND body IS NOT NULL),
valid AS (
  SELECT fetch_seq, json_extract(payload, '$.props.pageProps.initialJobs.jobsInPage') AS jobs
  FROM pages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
items AS (
  SELECT fetch_seq, CAST(i AS INTEGER) AS position, json_extract(jobs, '$[' || i || ']') AS item
  FROM valid, range(CAST(coalesce(json_array_length(jobs), 0) AS BIGINT)) r(i))
SELECT job_id, fetch_seq, position FROM (
  SELECT trim(coalesce(json_extract_string(item, '$.id'), ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS job_id,
         trim(coalesce(json_extract_string(item, '$.title'), ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS title, fetch_seq, position
  FROM items)
WHERE job_id <> '' AND title <> ''
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetch_seq, position) = 1
