-- Long form of the salary-family flags of each cleaned posting.
WITH f AS (
  SELECT source_platform, seq,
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
  FROM flagged_postings)
SELECT source_platform, seq, 'Excel/Office' AS skill, f0 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'SQL/Database' AS skill, f1 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Python' AS skill, f2 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Java' AS skill, f3 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'SAP/ERP' AS skill, f4 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Sales/Marketing' AS skill, f5 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Accounting/Finance' AS skill, f6 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Design/UI-UX' AS skill, f7 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Cloud (AWS/Azure)' AS skill, f8 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Digital Marketing' AS skill, f9 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Leadership' AS skill, f10 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Communication' AS skill, f11 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'English Proficiency' AS skill, f12 AS flag FROM f
UNION ALL
SELECT source_platform, seq, 'Teamwork' AS skill, f13 AS flag FROM f
