-- One posting row per item of Glints listing pages, with normalised type,
-- education, location, salary, experience, skills, date and URL.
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
, fields AS (
  SELECT fetch_seq, position, item,
    trim(coalesce(json_extract_string(item, '$.id'), ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS job_id,
    trim(coalesce(json_extract_string(item, '$.title'), ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS title,
    CASE WHEN json_type(item, '$.minYearsOfExperience') = 'NULL' THEN NULL
         ELSE json_extract(item, '$.minYearsOfExperience')::VARCHAR END AS a,
    CASE WHEN json_type(item, '$.maxYearsOfExperience') = 'NULL' THEN NULL
         ELSE json_extract(item, '$.maxYearsOfExperience')::VARCHAR END AS b,
    json_extract(item, '$.salaries') AS salaries,
    json_extract_string(item, '$.updatedAt') AS updated
  FROM items),
loc AS (
  SELECT fetch_seq, position,
    list_prepend(json_extract_string(item, '$.location.formattedName'),
      list_transform(list_filter(
        coalesce(CAST(json_extract(item, '$.location.parents') AS JSON[]), []),
        lambda p: TRY_CAST(json_extract_string(p, '$.level') AS DOUBLE) IN (2, 3)),
        lambda p: json_extract_string(p, '$.formattedName'))) AS names,
    list_transform(coalesce(CAST(json_extract(item, '$.skills') AS JSON[]), []),
      lambda s: json_extract_string(s, '$.skill.name')) AS skills
  FROM items),
sal AS (
  SELECT fetch_seq, position,
    coalesce(list_filter(coalesce(CAST(salaries AS JSON[]), []),
                         lambda s: json_extract_string(s, '$.salaryType') = 'BASIC')[1],
             coalesce(CAST(salaries AS JSON[]), [])[1]) AS entry
  FROM fields),
bounds AS (
  SELECT fetch_seq, position, entry IS NULL AS none,
    TRY_CAST(json_extract(entry, '$.minAmount')::VARCHAR AS DECIMAL(38,6)) AS lo,
    TRY_CAST(json_extract(entry, '$.maxAmount')::VARCHAR AS DECIMAL(38,6)) AS hi
  FROM sal)
SELECT f.fetch_seq, f.position, f.job_id, f.title AS job_title,
  coalesce(json_extract_string(f.item, '$.company.name'), '') AS company_name,
  coalesce(array_to_string(list_filter(l.names, lambda n, i: n IS NOT NULL AND n <> ''
           AND list_position(l.names, n) = i), ', '), '') AS location,
  coalesce(array_to_string(list_transform(string_split(replace(json_extract_string(f.item, '$.type'), '_', ' '), ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' '), '') AS job_type,
  CASE WHEN f.a IS NULL AND f.b IS NULL THEN ''
       WHEN f.a IS NULL THEN '<= ' || f.b || ' tahun'
       WHEN f.b IS NULL THEN '>= ' || f.a || ' tahun'
       WHEN TRY_CAST(f.a AS DOUBLE) = TRY_CAST(f.b AS DOUBLE) THEN f.a || ' tahun'
       ELSE f.a || '-' || f.b || ' tahun' END AS experience_level,
  coalesce(array_to_string(list_transform(string_split(replace(json_extract_string(f.item, '$.educationLevel'), '_', ' '), ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' '), '') AS education_req,
  CASE WHEN s.none OR (s.lo IS NULL AND s.hi IS NULL) THEN ''
       WHEN s.lo IS NULL THEN 'Rp ' || replace(format('{:,}', CAST(trunc(s.hi) AS HUGEINT)), ',', '.')
       WHEN s.hi IS NULL THEN 'Rp ' || replace(format('{:,}', CAST(trunc(s.lo) AS HUGEINT)), ',', '.')
       WHEN s.lo = s.hi THEN 'Rp ' || replace(format('{:,}', CAST(trunc(s.lo) AS HUGEINT)), ',', '.')
       ELSE 'Rp ' || replace(format('{:,}', CAST(trunc(s.lo) AS HUGEINT)), ',', '.') || ' - ' || 'Rp ' || replace(format('{:,}', CAST(trunc(s.hi) AS HUGEINT)), ',', '.') END AS salary_range,
  coalesce(array_to_string(list_filter(l.skills, lambda n, i: n IS NOT NULL AND n <> ''
           AND list_position(l.skills, n) = i), ', '), '') AS job_requirements,
  '' AS job_responsibilities,
  CASE WHEN regexp_full_match(replace(f.updated, 'Z', '+00:00'),
         '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ](?:[01][0-9]|2[0-3])(?::?[0-5][0-9](?::?[0-5][0-9](?:[.,][0-9]+)?)?)?(?:[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9](?::?[0-5][0-9](?:\.[0-9]+)?)?)?)?)?')
         AND try_strptime(substr(f.updated, 1, 10), '%Y-%m-%d') IS NOT NULL
       THEN substr(f.updated, 1, 10) ELSE '' END AS posted_date,
  'Glints' AS source_platform,
  'https://gl.jobs.test/id/opportunities/jobs/'
    || coalesce(nullif(trim(regexp_replace(lower(f.title), '[^a-z0-9]+', '-', 'g'), '-'), ''), 'job')
    || '/' || f.job_id AS job_url
FROM fields f JOIN loc l USING (fetch_seq, position) JOIN bounds s USING (fetch_seq, position)
WHERE f.job_id <> '' AND f.title <> ''
