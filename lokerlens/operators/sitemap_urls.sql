-- Distinct canonical posting URLs of the Karir.com sitemaps in first-seen
-- order (sitemap fetch_seq, then position in the sitemap).
WITH locs AS (
  SELECT fetch_seq, pos, loc
  FROM (
    SELECT fetch_seq,
      unnest(regexp_extract_all(body, '<loc>(.*?)</loc>', 1)) AS loc,
      unnest(range(len(regexp_extract_all(body, '<loc>(.*?)</loc>', 1)))) AS pos
    FROM fetches
    WHERE source = 'karir' AND kind = 'sitemap' AND body IS NOT NULL)
  WHERE contains(loc, '/opportunities/')),
canon AS (
  SELECT fetch_seq, pos,
    replace(replace(loc, 'http://', 'https://'), 'https://www.kr.jobs.test', 'https://kr.jobs.test') AS url
  FROM locs),
firsts AS (
  SELECT url, fetch_seq, pos FROM canon
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_seq, pos) = 1)
SELECT url, CAST(row_number() OVER (ORDER BY fetch_seq, pos) - 1 AS INTEGER) AS ordinal, fetch_seq
FROM firsts
