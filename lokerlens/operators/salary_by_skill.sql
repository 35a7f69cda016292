-- Mean salary in millions per chart family (at least 3 postings).
WITH f AS (
  SELECT salary_avg_numeric,
    CAST(regexp_matches(req_text, '\b(excel|microsoft|office)\b') AS INTEGER) AS f0,
    CAST(regexp_matches(req_text, '\b(sales|marketing)\b') AS INTEGER) AS f1,
    CAST(regexp_matches(req_text, '\b(komunikasi|communication)\b') AS INTEGER) AS f2,
    CAST(regexp_matches(req_text, '\b(tim|team|teamwork)\b') AS INTEGER) AS f3,
    CAST(regexp_matches(req_text, '\b(sql|mysql|database)\b') AS INTEGER) AS f4,
    CAST(regexp_matches(req_text, '\b(python)\b') AS INTEGER) AS f5,
    CAST(regexp_matches(req_text, '\b(sap|erp)\b') AS INTEGER) AS f6,
    CAST(regexp_matches(req_text, '\b(design|desain|figma)\b') AS INTEGER) AS f7,
    CAST(regexp_matches(req_text, '\b(accounting|keuangan)\b') AS INTEGER) AS f8,
    CAST(regexp_matches(req_text, '\b(leadership|kepemimpinan)\b') AS INTEGER) AS f9
  FROM flagged_postings WHERE salary_avg_numeric IS NOT NULL),
agg AS (SELECT avg(CASE WHEN f0 = 1 THEN salary_avg_numeric END) AS a0, count(*) FILTER (WHERE f0 = 1) AS c0, avg(CASE WHEN f1 = 1 THEN salary_avg_numeric END) AS a1, count(*) FILTER (WHERE f1 = 1) AS c1, avg(CASE WHEN f2 = 1 THEN salary_avg_numeric END) AS a2, count(*) FILTER (WHERE f2 = 1) AS c2, avg(CASE WHEN f3 = 1 THEN salary_avg_numeric END) AS a3, count(*) FILTER (WHERE f3 = 1) AS c3, avg(CASE WHEN f4 = 1 THEN salary_avg_numeric END) AS a4, count(*) FILTER (WHERE f4 = 1) AS c4, avg(CASE WHEN f5 = 1 THEN salary_avg_numeric END) AS a5, count(*) FILTER (WHERE f5 = 1) AS c5, avg(CASE WHEN f6 = 1 THEN salary_avg_numeric END) AS a6, count(*) FILTER (WHERE f6 = 1) AS c6, avg(CASE WHEN f7 = 1 THEN salary_avg_numeric END) AS a7, count(*) FILTER (WHERE f7 = 1) AS c7, avg(CASE WHEN f8 = 1 THEN salary_avg_numeric END) AS a8, count(*) FILTER (WHERE f8 = 1) AS c8, avg(CASE WHEN f9 = 1 THEN salary_avg_numeric END) AS a9, count(*) FILTER (WHERE f9 = 1) AS c9 FROM f)
SELECT skill, a / 1000000.0 AS avg_salary, CAST(c AS BIGINT) AS count FROM (
  SELECT 'Excel/Office' AS skill, a0 AS a, c0 AS c FROM agg
  UNION ALL SELECT 'Sales/Marketing' AS skill, a1 AS a, c1 AS c FROM agg
  UNION ALL SELECT 'Communication' AS skill, a2 AS a, c2 AS c FROM agg
  UNION ALL SELECT 'Teamwork' AS skill, a3 AS a, c3 AS c FROM agg
  UNION ALL SELECT 'SQL/Database' AS skill, a4 AS a, c4 AS c FROM agg
  UNION ALL SELECT 'Python' AS skill, a5 AS a, c5 AS c FROM agg
  UNION ALL SELECT 'SAP/ERP' AS skill, a6 AS a, c6 AS c FROM agg
  UNION ALL SELECT 'Design/UI-UX' AS skill, a7 AS a, c7 AS c FROM agg
  UNION ALL SELECT 'Accounting' AS skill, a8 AS a, c8 AS c FROM agg
  UNION ALL SELECT 'Leadership' AS skill, a9 AS a, c9 AS c FROM agg) WHERE c >= 3
