-- Cleaned postings with their lower-cased requirements prepared for whole-word
-- tests: non-ASCII letters and digits become '_' so RE2's ASCII \b acts as a
-- Unicode word boundary.
SELECT c.*,
  regexp_replace(regexp_replace(lower(coalesce(c.job_requirements, '')),
    '[^\x00-\x7F\PL]', '_', 'g'), '[^\x00-\x7F\PN]', '_', 'g') AS req_text
FROM cleaned_postings c
