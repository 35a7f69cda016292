-- Summed hard and soft chart-family flags per group.
WITH f AS (
  SELECT experience_group,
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
  FROM flagged_postings),
agg AS (SELECT experience_group, count(*) AS n, sum(f0) AS s0, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3, sum(f4) AS s4, sum(f5) AS s5, sum(f6) AS s6, sum(f7) AS s7, sum(f8) AS s8, sum(f9) AS s9 FROM f GROUP BY experience_group),
g AS (SELECT * FROM (VALUES ('Fresh Graduate', 0), ('Junior', 1), ('Mid', 2), ('Senior', 3)) g(experience_group, gi)),
ga AS (SELECT g.experience_group, g.gi, coalesce(n, 0) AS n, coalesce(s0, 0) AS s0, coalesce(s1, 0) AS s1, coalesce(s2, 0) AS s2, coalesce(s3, 0) AS s3, coalesce(s4, 0) AS s4, coalesce(s5, 0) AS s5, coalesce(s6, 0) AS s6, coalesce(s7, 0) AS s7, coalesce(s8, 0) AS s8, coalesce(s9, 0) AS s9 FROM g LEFT JOIN agg USING (experience_group))
SELECT experience_group, CAST(s0 + s1 + s4 + s5 + s6 + s7 + s8 AS BIGINT) AS hard, CAST(s2 + s3 + s9 AS BIGINT) AS soft FROM ga
