-- Tagged postings with every text field stripped of Unicode whitespace and
-- the placeholders '', 'nan', 'NaN', 'None' nulled. ws.chars is every
-- character Python's str.strip() removes.
SELECT source_table, table_order, seq,
  CASE WHEN trim(job_title, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(job_title, ws.chars) END AS job_title,
  CASE WHEN trim(company_name, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(company_name, ws.chars) END AS company_name,
  CASE WHEN trim(location, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(location, ws.chars) END AS location,
  CASE WHEN trim(job_type, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(job_type, ws.chars) END AS job_type,
  CASE WHEN trim(experience_level, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(experience_level, ws.chars) END AS experience_level,
  CASE WHEN trim(education_req, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(education_req, ws.chars) END AS education_req,
  CASE WHEN trim(salary_range, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(salary_range, ws.chars) END AS salary_range,
  CASE WHEN trim(job_requirements, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(job_requirements, ws.chars) END AS job_requirements,
  CASE WHEN trim(job_responsibilities, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(job_responsibilities, ws.chars) END AS job_responsibilities,
  CASE WHEN trim(posted_date, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(posted_date, ws.chars) END AS posted_date,
  CASE WHEN trim(source_platform, ws.chars) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE trim(source_platform, ws.chars) END AS source_platform
FROM tagged_postings,
  (SELECT (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS chars) ws
