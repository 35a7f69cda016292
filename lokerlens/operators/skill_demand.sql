-- Cleaned postings asking for each dashboard family.
WITH flags AS (
  SELECT
    CAST(regexp_matches(req_text, '\b(excel|microsoft|office)\b') AS INTEGER) AS f0,
    CAST(regexp_matches(req_text, '\b(sales|marketing)\b') AS INTEGER) AS f1,
    CAST(regexp_matches(req_text, '\b(sql|mysql|database)\b') AS INTEGER) AS f2,
    CAST(regexp_matches(req_text, '\b(python)\b') AS INTEGER) AS f3,
    CAST(regexp_matches(req_text, '\b(sap|erp)\b') AS INTEGER) AS f4,
    CAST(regexp_matches(req_text, '\b(design|desain|figma|ui|ux)\b') AS INTEGER) AS f5,
    CAST(regexp_matches(req_text, '\b(accounting|keuangan|finance)\b') AS INTEGER) AS f6,
    CAST(regexp_matches(req_text, '\b(seo|digital|ads)\b') AS INTEGER) AS f7,
    CAST(regexp_matches(req_text, '\b(aws|azure|cloud)\b') AS INTEGER) AS f8,
    CAST(regexp_matches(req_text, '\b(java)\b') AS INTEGER) AS f9,
    CAST(regexp_matches(req_text, '\b(komunikasi|communication)\b') AS INTEGER) AS f10,
    CAST(regexp_matches(req_text, '\b(tim|team|teamwork)\b') AS INTEGER) AS f11,
    CAST(regexp_matches(req_text, '\b(leadership|kepemimpinan)\b') AS INTEGER) AS f12,
    CAST(regexp_matches(req_text, '\b(inggris|english)\b') AS INTEGER) AS f13,
    CAST(regexp_matches(req_text, '\b(teliti|detail)\b') AS INTEGER) AS f14,
    CAST(regexp_matches(req_text, '\b(problem|solving)\b') AS INTEGER) AS f15
  FROM flagged_postings),
agg AS (SELECT sum(f0) AS s0, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3, sum(f4) AS s4, sum(f5) AS s5, sum(f6) AS s6, sum(f7) AS s7, sum(f8) AS s8, sum(f9) AS s9, sum(f10) AS s10, sum(f11) AS s11, sum(f12) AS s12, sum(f13) AS s13, sum(f14) AS s14, sum(f15) AS s15 FROM flags)
SELECT skill, CAST(coalesce(v, 0) AS BIGINT) AS jumlah FROM (
  SELECT 'Excel/Office' AS skill, 0 AS family_index, s0 AS v FROM agg
  UNION ALL SELECT 'Sales/Marketing' AS skill, 1 AS family_index, s1 AS v FROM agg
  UNION ALL SELECT 'SQL/Database' AS skill, 2 AS family_index, s2 AS v FROM agg
  UNION ALL SELECT 'Python' AS skill, 3 AS family_index, s3 AS v FROM agg
  UNION ALL SELECT 'SAP/ERP' AS skill, 4 AS family_index, s4 AS v FROM agg
  UNION ALL SELECT 'Design/UI-UX' AS skill, 5 AS family_index, s5 AS v FROM agg
  UNION ALL SELECT 'Accounting' AS skill, 6 AS family_index, s6 AS v FROM agg
  UNION ALL SELECT 'Digital Marketing' AS skill, 7 AS family_index, s7 AS v FROM agg
  UNION ALL SELECT 'Cloud (AWS/Azure)' AS skill, 8 AS family_index, s8 AS v FROM agg
  UNION ALL SELECT 'Java' AS skill, 9 AS family_index, s9 AS v FROM agg
  UNION ALL SELECT 'Communication' AS skill, 10 AS family_index, s10 AS v FROM agg
  UNION ALL SELECT 'Teamwork' AS skill, 11 AS family_index, s11 AS v FROM agg
  UNION ALL SELECT 'Leadership' AS skill, 12 AS family_index, s12 AS v FROM agg
  UNION ALL SELECT 'English' AS skill, 13 AS family_index, s13 AS v FROM agg
  UNION ALL SELECT 'Detail Oriented' AS skill, 14 AS family_index, s14 AS v FROM agg
  UNION ALL SELECT 'Problem Solving' AS skill, 15 AS family_index, s15 AS v FROM agg)
