-- The salary report job returns the premium per skill family.
WITH flags AS (
  SELECT salary_avg_numeric,
    CAST(regexp_matches(req_text, '\b(excel|microsoft|office)\b') AS INTEGER) AS f0,
    CAST(regexp_matches(req_text, '\b(sql|mysql|database)\b') AS INTEGER) AS f1,
    CAST(regexp_matches(req_text, '\b(python)\b') AS INTEGER) AS f2,
    CAST(regexp_matches(req_text, '\b(java)\b') AS INTEGER) AS f3,
    CAST(regexp_matches(req_text, '\b(sap|erp)\b') AS INTEGER) AS f4,
    CAST(regexp_matches(req_text, '\b(sales|marketing)\b') AS INTEGER) AS f5,
    CAST(regexp_matches(req_text, '\b(accounting|keuangan|finance)\b') AS INTEGER) AS f6,
    CAST(regexp_matches(req_text, '\b(design|desain|figma|ui|ux)\b') AS INTEGER) AS f7,
    CAST(regexp_matches(req_text, '\b(aws|azure|cloud)\b') AS INTEGER) AS f8,
    CAST(regexp_matches(req_text, '\b(seo|digital|ads)\b') AS INTEGER) AS f9,
    CAST(regexp_matches(req_text, '\b(leadership|kepemimpinan)\b') AS INTEGER) AS f10,
    CAST(regexp_matches(req_text, '\b(komunikasi|communication)\b') AS INTEGER) AS f11,
    CAST(regexp_matches(req_text, '\b(inggris|english)\b') AS INTEGER) AS f12,
    CAST(regexp_matches(req_text, '\b(tim|team|teamwork)\b') AS INTEGER) AS f13
  FROM flagged_postings WHERE salary_avg_numeric IS NOT NULL),
agg AS (SELECT
    avg(CASE WHEN f0 = 1 THEN salary_avg_numeric END) AS a0, avg(CASE WHEN f0 = 0 THEN salary_avg_numeric END) AS b0, count(*) FILTER (WHERE f0 = 1) AS cw0, count(*) FILTER (WHERE f0 = 0) AS cn0,
    avg(CASE WHEN f1 = 1 THEN salary_avg_numeric END) AS a1, avg(CASE WHEN f1 = 0 THEN salary_avg_numeric END) AS b1, count(*) FILTER (WHERE f1 = 1) AS cw1, count(*) FILTER (WHERE f1 = 0) AS cn1,
    avg(CASE WHEN f2 = 1 THEN salary_avg_numeric END) AS a2, avg(CASE WHEN f2 = 0 THEN salary_avg_numeric END) AS b2, count(*) FILTER (WHERE f2 = 1) AS cw2, count(*) FILTER (WHERE f2 = 0) AS cn2,
    avg(CASE WHEN f3 = 1 THEN salary_avg_numeric END) AS a3, avg(CASE WHEN f3 = 0 THEN salary_avg_numeric END) AS b3, count(*) FILTER (WHERE f3 = 1) AS cw3, count(*) FILTER (WHERE f3 = 0) AS cn3,
    avg(CASE WHEN f4 = 1 THEN salary_avg_numeric END) AS a4, avg(CASE WHEN f4 = 0 THEN salary_avg_numeric END) AS b4, count(*) FILTER (WHERE f4 = 1) AS cw4, count(*) FILTER (WHERE f4 = 0) AS cn4,
    avg(CASE WHEN f5 = 1 THEN salary_avg_numeric END) AS a5, avg(CASE WHEN f5 = 0 THEN salary_avg_numeric END) AS b5, count(*) FILTER (WHERE f5 = 1) AS cw5, count(*) FILTER (WHERE f5 = 0) AS cn5,
    avg(CASE WHEN f6 = 1 THEN salary_avg_numeric END) AS a6, avg(CASE WHEN f6 = 0 THEN salary_avg_numeric END) AS b6, count(*) FILTER (WHERE f6 = 1) AS cw6, count(*) FILTER (WHERE f6 = 0) AS cn6,
    avg(CASE WHEN f7 = 1 THEN salary_avg_numeric END) AS a7, avg(CASE WHEN f7 = 0 THEN salary_avg_numeric END) AS b7, count(*) FILTER (WHERE f7 = 1) AS cw7, count(*) FILTER (WHERE f7 = 0) AS cn7,
    avg(CASE WHEN f8 = 1 THEN salary_avg_numeric END) AS a8, avg(CASE WHEN f8 = 0 THEN salary_avg_numeric END) AS b8, count(*) FILTER (WHERE f8 = 1) AS cw8, count(*) FILTER (WHERE f8 = 0) AS cn8,
    avg(CASE WHEN f9 = 1 THEN salary_avg_numeric END) AS a9, avg(CASE WHEN f9 = 0 THEN salary_avg_numeric END) AS b9, count(*) FILTER (WHERE f9 = 1) AS cw9, count(*) FILTER (WHERE f9 = 0) AS cn9,
    avg(CASE WHEN f10 = 1 THEN salary_avg_numeric END) AS a10, avg(CASE WHEN f10 = 0 THEN salary_avg_numeric END) AS b10, count(*) FILTER (WHERE f10 = 1) AS cw10, count(*) FILTER (WHERE f10 = 0) AS cn10,
    avg(CASE WHEN f11 = 1 THEN salary_avg_numeric END) AS a11, avg(CASE WHEN f11 = 0 THEN salary_avg_numeric END) AS b11, count(*) FILTER (WHERE f11 = 1) AS cw11, count(*) FILTER (WHERE f11 = 0) AS cn11,
    avg(CASE WHEN f12 = 1 THEN salary_avg_numeric END) AS a12, avg(CASE WHEN f12 = 0 THEN salary_avg_numeric END) AS b12, count(*) FILTER (WHERE f12 = 1) AS cw12, count(*) FILTER (WHERE f12 = 0) AS cn12,
    avg(CASE WHEN f13 = 1 THEN salary_avg_numeric END) AS a13, avg(CASE WHEN f13 = 0 THEN salary_avg_numeric END) AS b13, count(*) FILTER (WHERE f13 = 1) AS cw13, count(*) FILTER (WHERE f13 = 0) AS cn13
  FROM flags),
fam AS (
  SELECT 'Excel/Office' AS skill, 0 AS family_index, a0 AS a, b0 AS b, cw0 AS cw, cn0 AS cn FROM agg
  UNION ALL SELECT 'SQL/Database' AS skill, 1 AS family_index, a1 AS a, b1 AS b, cw1 AS cw, cn1 AS cn FROM agg
  UNION ALL SELECT 'Python' AS skill, 2 AS family_index, a2 AS a, b2 AS b, cw2 AS cw, cn2 AS cn FROM agg
  UNION ALL SELECT 'Java' AS skill, 3 AS family_index, a3 AS a, b3 AS b, cw3 AS cw, cn3 AS cn FROM agg
  UNION ALL SELECT 'SAP/ERP' AS skill, 4 AS family_index, a4 AS a, b4 AS b, cw4 AS cw, cn4 AS cn FROM agg
  UNION ALL SELECT 'Sales/Marketing' AS skill, 5 AS family_index, a5 AS a, b5 AS b, cw5 AS cw, cn5 AS cn FROM agg
  UNION ALL SELECT 'Accounting/Finance' AS skill, 6 AS family_index, a6 AS a, b6 AS b, cw6 AS cw, cn6 AS cn FROM agg
  UNION ALL SELECT 'Design/UI-UX' AS skill, 7 AS family_index, a7 AS a, b7 AS b, cw7 AS cw, cn7 AS cn FROM agg
  UNION ALL SELECT 'Cloud (AWS/Azure)' AS skill, 8 AS family_index, a8 AS a, b8 AS b, cw8 AS cw, cn8 AS cn FROM agg
  UNION ALL SELECT 'Digital Marketing' AS skill, 9 AS family_index, a9 AS a, b9 AS b, cw9 AS cw, cn9 AS cn FROM agg
  UNION ALL SELECT 'Leadership' AS skill, 10 AS family_index, a10 AS a, b10 AS b, cw10 AS cw, cn10 AS cn FROM agg
  UNION ALL SELECT 'Communication' AS skill, 11 AS family_index, a11 AS a, b11 AS b, cw11 AS cw, cn11 AS cn FROM agg
  UNION ALL SELECT 'English Proficiency' AS skill, 12 AS family_index, a12 AS a, b12 AS b, cw12 AS cw, cn12 AS cn FROM agg
  UNION ALL SELECT 'Teamwork' AS skill, 13 AS family_index, a13 AS a, b13 AS b, cw13 AS cw, cn13 AS cn FROM agg)
SELECT skill, CAST(round_even(a, 0) AS BIGINT) AS avg_salary_with, CAST(round_even(b, 0) AS BIGINT) AS avg_salary_without,
  CAST(round_even(a - b, 0) AS BIGINT) AS salary_diff, CAST(cw AS BIGINT) AS count_with, CAST(cn AS BIGINT) AS count_without
FROM fam WHERE cw >= 3
