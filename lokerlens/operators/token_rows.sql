-- One row per token occurrence in each cleaned posting's lower-cased
-- requirements (runs of a-z 0-9 + # . / between word boundaries).
SELECT c.source_platform, c.seq, c.experience_group, c.education_min, u.pos, u.token
FROM flagged_postings c,
  LATERAL (SELECT generate_subscripts(t, 1) AS pos, unnest(t) AS token
           FROM (SELECT regexp_extract_all(c.req_text, '\b[a-z0-9+#./]+\b') AS t)) u
