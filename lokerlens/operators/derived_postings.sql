-- Trimmed postings (placeholders nulled) with the standard job type and the
-- seven derived columns, one row per input row.
SELECT
  t.source_table, t.table_order,
  t.seq, t.job_title, t.company_name, t.location,
  CASE t.job_type WHEN 'FULL_TIME' THEN 'Full Time' WHEN 'CONTRACTOR' THEN 'Contract'
    WHEN 'INTERN' THEN 'Internship' ELSE t.job_type END AS job_type,
  t.experience_level, t.education_req, t.salary_range, t.job_requirements,
  t.job_responsibilities, t.posted_date, t.source_platform,
  CASE
    WHEN t.education_req IS NULL THEN 'Unknown'
    WHEN contains(upper(t.education_req), 'APA SAJA') OR contains(upper(t.education_req), 'ANY') THEN 'Apa Saja'
    WHEN contains(upper(t.education_req), 'SD') OR contains(upper(t.education_req), 'PRIMARY') THEN 'SD'
    WHEN contains(upper(t.education_req), 'SMA') OR contains(upper(t.education_req), 'SMK')
      OR contains(upper(t.education_req), 'HIGH SCHOOL') THEN 'SMA/SMK'
    WHEN contains(upper(t.education_req), 'D3') OR contains(upper(t.education_req), 'DIPLOMA') THEN 'D3'
    WHEN contains(upper(t.education_req), 'S1') OR contains(upper(t.education_req), 'BACHELOR') THEN 'S1'
    WHEN contains(upper(t.education_req), 'S2') OR contains(upper(t.education_req), 'MASTER') THEN 'S2'
    ELSE 'Unknown' END AS education_min,
  CASE
    WHEN t.salary_range IS NULL OR t.salary_range = 'Tidak Disebutkan' THEN NULL
    WHEN len(regexp_extract_all(replace(replace(t.salary_range, '.', ''), ',', ''), '[0-9]+')) >= 2 THEN
      (CAST(regexp_extract_all(replace(replace(t.salary_range, '.', ''), ',', ''), '[0-9]+')[1] AS DOUBLE)
       + CAST(regexp_extract_all(replace(replace(t.salary_range, '.', ''), ',', ''), '[0-9]+')[2] AS DOUBLE)) / 2
    WHEN len(regexp_extract_all(replace(replace(t.salary_range, '.', ''), ',', ''), '[0-9]+')) = 1 THEN
      CAST(regexp_extract_all(replace(replace(t.salary_range, '.', ''), ',', ''), '[0-9]+')[1] AS DOUBLE)
    ELSE NULL END AS salary_avg_numeric,
  CASE
    WHEN t.experience_level IS NULL OR t.experience_level = 'Unknown' THEN 'Unknown'
    WHEN contains(lower(t.experience_level), '0') OR contains(lower(t.experience_level), 'fresh') THEN 'Fresh Graduate'
    WHEN contains(lower(t.experience_level), '1') OR contains(lower(t.experience_level), '2') THEN 'Junior'
    WHEN contains(lower(t.experience_level), '3') OR contains(lower(t.experience_level), '4')
      OR contains(lower(t.experience_level), '5') THEN 'Mid'
    WHEN contains(lower(t.experience_level), '8') THEN 'Senior'
    ELSE 'Unknown' END AS experience_group,
  CAST(regexp_matches(t.flag_text, '\b(sales|marketing)\b') AS INTEGER) AS req_sales,
  CAST(regexp_matches(t.flag_text, '\b(excel|microsoft|office)\b') AS INTEGER) AS req_excel_office,
  CAST(regexp_matches(t.flag_text, '\b(komunikasi|communication)\b') AS INTEGER) AS req_komunikasi,
  CAST(regexp_matches(t.flag_text, '\b(inggris|english)\b') AS INTEGER) AS req_english
FROM (
  SELECT p.*,
    -- Non-ASCII letters and digits become '_' so that RE2's ASCII \b acts as
    -- a Unicode word boundary.
    regexp_replace(regexp_replace(
      lower(coalesce(p.job_requirements, '') || ' ' || coalesce(p.job_responsibilities, '')),
      '[^\x00-\x7F\PL]', '_', 'g'), '[^\x00-\x7F\PN]', '_', 'g') AS flag_text
  FROM trimmed_postings p
) t
