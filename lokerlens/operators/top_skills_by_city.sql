-- Top eight geo families in the five cities with most postings.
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
    ELSE 'Lainnya' END AS city,
    CAST(regexp_matches(req_text, '\b(excel|microsoft|office)\b') AS INTEGER) AS f0,
    CAST(regexp_matches(req_text, '\b(sales|marketing)\b') AS INTEGER) AS f1,
    CAST(regexp_matches(req_text, '\b(sql|mysql|database)\b') AS INTEGER) AS f2,
    CAST(regexp_matches(req_text, '\b(python)\b') AS INTEGER) AS f3,
    CAST(regexp_matches(req_text, '\b(sap|erp)\b') AS INTEGER) AS f4,
    CAST(regexp_matches(req_text, '\b(komunikasi|communication)\b') AS INTEGER) AS f5,
    CAST(regexp_matches(req_text, '\b(tim|team|teamwork)\b') AS INTEGER) AS f6,
    CAST(regexp_matches(req_text, '\b(design|desain|figma|ui|ux)\b') AS INTEGER) AS f7,
    CAST(regexp_matches(req_text, '\b(accounting|keuangan|finance)\b') AS INTEGER) AS f8,
    CAST(regexp_matches(req_text, '\b(seo|digital|ads)\b') AS INTEGER) AS f9,
    CAST(regexp_matches(req_text, '\b(leadership|kepemimpinan)\b') AS INTEGER) AS f10,
    CAST(regexp_matches(req_text, '\b(inggris|english)\b') AS INTEGER) AS f11
  FROM flagged_postings),
agg AS (SELECT city, count(*) AS n, sum(f0) AS s0, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3, sum(f4) AS s4, sum(f5) AS s5, sum(f6) AS s6, sum(f7) AS s7, sum(f8) AS s8, sum(f9) AS s9, sum(f10) AS s10, sum(f11) AS s11 FROM f GROUP BY city),
top AS (SELECT * FROM agg QUALIFY row_number() OVER (ORDER BY n DESC, city) <= 5),
l AS (
  SELECT city, n, 'Excel/Office' AS skill, 0 AS fi, s0 AS c FROM top
  UNION ALL SELECT city, n, 'Sales/Marketing' AS skill, 1 AS fi, s1 AS c FROM top
  UNION ALL SELECT city, n, 'SQL/Database' AS skill, 2 AS fi, s2 AS c FROM top
  UNION ALL SELECT city, n, 'Python' AS skill, 3 AS fi, s3 AS c FROM top
  UNION ALL SELECT city, n, 'SAP/ERP' AS skill, 4 AS fi, s4 AS c FROM top
  UNION ALL SELECT city, n, 'Communication' AS skill, 5 AS fi, s5 AS c FROM top
  UNION ALL SELECT city, n, 'Teamwork' AS skill, 6 AS fi, s6 AS c FROM top
  UNION ALL SELECT city, n, 'Design/UI-UX' AS skill, 7 AS fi, s7 AS c FROM top
  UNION ALL SELECT city, n, 'Accounting' AS skill, 8 AS fi, s8 AS c FROM top
  UNION ALL SELECT city, n, 'Digital Marketing' AS skill, 9 AS fi, s9 AS c FROM top
  UNION ALL SELECT city, n, 'Leadership' AS skill, 10 AS fi, s10 AS c FROM top
  UNION ALL SELECT city, n, 'English' AS skill, 11 AS fi, s11 AS c FROM top)
SELECT city, skill, CAST(c AS BIGINT) AS count, round_even(100.0 * c / n, 1) AS percentage FROM l WHERE c > 0
QUALIFY row_number() OVER (PARTITION BY city ORDER BY c DESC, fi) <= 8
