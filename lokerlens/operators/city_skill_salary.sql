-- Mean and median salary per analysis city and salary family.
WITH f AS (
  SELECT CASE WHEN location IS NULL THEN 'Unknown'
    WHEN contains(lower(location), 'jakarta selatan') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta pusat') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta timur') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta barat') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta utara') THEN 'Jakarta'
    WHEN contains(lower(location), 'jakarta raya') THEN 'Jakarta'
    WHEN contains(lower(location), 'dki jakarta') THEN 'Jakarta'
    WHEN contains(lower(location), 'dki-jakarta') THEN 'Jakarta'
    WHEN contains(lower(location), 'kebayoran') THEN 'Jakarta'
    WHEN contains(lower(location), 'menteng') THEN 'Jakarta'
    WHEN contains(lower(location), 'kuningan') THEN 'Jakarta'
    WHEN contains(lower(location), 'senayan') THEN 'Jakarta'
    WHEN contains(lower(location), 'sudirman') THEN 'Jakarta'
    WHEN contains(lower(location), 'surabaya') THEN 'Surabaya'
    WHEN contains(lower(location), 'bandung') THEN 'Bandung'
    WHEN contains(lower(location), 'semarang') THEN 'Semarang'
    WHEN contains(lower(location), 'tangerang') THEN 'Tangerang'
    WHEN contains(lower(location), 'bekasi') THEN 'Bekasi'
    WHEN contains(lower(location), 'denpasar') THEN 'Denpasar'
    WHEN contains(lower(location), 'medan') THEN 'Medan'
    WHEN contains(lower(location), 'yogyakarta') THEN 'Yogyakarta'
    WHEN contains(lower(location), 'malang') THEN 'Malang'
    WHEN contains(lower(location), 'makassar') THEN 'Makassar'
    WHEN contains(lower(location), 'pekalongan') THEN 'Pekalongan'
    WHEN contains(lower(location), 'bogor') THEN 'Bogor'
    WHEN contains(lower(location), 'depok') THEN 'Depok'
    ELSE 'Lainnya' END AS city, salary_avg_numeric,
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
l AS (
  SELECT city, 'Excel/Office' AS skill, salary_avg_numeric FROM f WHERE f0 = 1
  UNION ALL SELECT city, 'SQL/Database' AS skill, salary_avg_numeric FROM f WHERE f1 = 1
  UNION ALL SELECT city, 'Python' AS skill, salary_avg_numeric FROM f WHERE f2 = 1
  UNION ALL SELECT city, 'Java' AS skill, salary_avg_numeric FROM f WHERE f3 = 1
  UNION ALL SELECT city, 'SAP/ERP' AS skill, salary_avg_numeric FROM f WHERE f4 = 1
  UNION ALL SELECT city, 'Sales/Marketing' AS skill, salary_avg_numeric FROM f WHERE f5 = 1
  UNION ALL SELECT city, 'Accounting/Finance' AS skill, salary_avg_numeric FROM f WHERE f6 = 1
  UNION ALL SELECT city, 'Design/UI-UX' AS skill, salary_avg_numeric FROM f WHERE f7 = 1
  UNION ALL SELECT city, 'Cloud (AWS/Azure)' AS skill, salary_avg_numeric FROM f WHERE f8 = 1
  UNION ALL SELECT city, 'Digital Marketing' AS skill, salary_avg_numeric FROM f WHERE f9 = 1
  UNION ALL SELECT city, 'Leadership' AS skill, salary_avg_numeric FROM f WHERE f10 = 1
  UNION ALL SELECT city, 'Communication' AS skill, salary_avg_numeric FROM f WHERE f11 = 1
  UNION ALL SELECT city, 'English Proficiency' AS skill, salary_avg_numeric FROM f WHERE f12 = 1
  UNION ALL SELECT city, 'Teamwork' AS skill, salary_avg_numeric FROM f WHERE f13 = 1)
SELECT city, skill, round_even(avg(salary_avg_numeric), 0) AS avg_salary, round_even(median(salary_avg_numeric), 0) AS median_salary, CAST(count(*) AS BIGINT) AS jumlah FROM l GROUP BY city, skill
