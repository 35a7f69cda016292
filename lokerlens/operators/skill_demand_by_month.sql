-- Monthly postings per salary family with the month's share.
WITH f AS (
  SELECT substr(posted_date, 1, 7) AS month,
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
  FROM flagged_postings
  WHERE regexp_full_match(posted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(posted_date, '%Y-%m-%d') IS NOT NULL),
agg AS (SELECT month, count(*) AS mp, sum(f0) AS s0, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3, sum(f4) AS s4, sum(f5) AS s5, sum(f6) AS s6, sum(f7) AS s7, sum(f8) AS s8, sum(f9) AS s9, sum(f10) AS s10, sum(f11) AS s11, sum(f12) AS s12, sum(f13) AS s13 FROM f GROUP BY month)
SELECT month, skill, CAST(p AS BIGINT) AS postings, CAST(mp AS BIGINT) AS month_postings, p / mp AS share FROM (
  SELECT month, 'Excel/Office' AS skill, s0 AS p, mp FROM agg
  UNION ALL SELECT month, 'SQL/Database' AS skill, s1 AS p, mp FROM agg
  UNION ALL SELECT month, 'Python' AS skill, s2 AS p, mp FROM agg
  UNION ALL SELECT month, 'Java' AS skill, s3 AS p, mp FROM agg
  UNION ALL SELECT month, 'SAP/ERP' AS skill, s4 AS p, mp FROM agg
  UNION ALL SELECT month, 'Sales/Marketing' AS skill, s5 AS p, mp FROM agg
  UNION ALL SELECT month, 'Accounting/Finance' AS skill, s6 AS p, mp FROM agg
  UNION ALL SELECT month, 'Design/UI-UX' AS skill, s7 AS p, mp FROM agg
  UNION ALL SELECT month, 'Cloud (AWS/Azure)' AS skill, s8 AS p, mp FROM agg
  UNION ALL SELECT month, 'Digital Marketing' AS skill, s9 AS p, mp FROM agg
  UNION ALL SELECT month, 'Leadership' AS skill, s10 AS p, mp FROM agg
  UNION ALL SELECT month, 'Communication' AS skill, s11 AS p, mp FROM agg
  UNION ALL SELECT month, 'English Proficiency' AS skill, s12 AS p, mp FROM agg
  UNION ALL SELECT month, 'Teamwork' AS skill, s13 AS p, mp FROM agg) WHERE p > 0
