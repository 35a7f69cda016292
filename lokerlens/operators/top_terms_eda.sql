-- Twenty most frequent words per class, exploration lexicon.
WITH f AS (SELECT token, CAST(count(*) AS BIGINT) AS count FROM token_rows GROUP BY token),
c AS (
  SELECT *, CASE WHEN list_contains(['sales', 'marketing', 'excel', 'microsoft', 'office', 'word', 'powerpoint', 'python', 'java', 'php', 'javascript', 'js', 'react', 'sql', 'mysql', 'database', 'tableau', 'sap', 'erp', 'seo', 'sem', 'digital', 'ads', 'accounting', 'finance', 'keuangan', 'teknik', 'komputer', 'software', 'ui', 'ux', 'design', 'desain', 'pemasaran', 'pajak', 'cloud'], token) THEN 'hard' ELSE 'soft' END AS skill_type
  FROM f WHERE list_contains(['sales', 'marketing', 'excel', 'microsoft', 'office', 'word', 'powerpoint', 'python', 'java', 'php', 'javascript', 'js', 'react', 'sql', 'mysql', 'database', 'tableau', 'sap', 'erp', 'seo', 'sem', 'digital', 'ads', 'accounting', 'finance', 'keuangan', 'teknik', 'komputer', 'software', 'ui', 'ux', 'design', 'desain', 'pemasaran', 'pajak', 'cloud', 'komunikasi', 'communication', 'tim', 'team', 'teamwork', 'kolaborasi', 'teliti', 'detail', 'jujur', 'disiplin', 'gigih', 'kreatif', 'creative', 'mandiri', 'independent', 'leadership', 'kepemimpinan', 'problem', 'solving', 'analitis', 'inggris', 'english'], token))
SELECT skill_type, CAST(row_number() OVER (PARTITION BY skill_type ORDER BY count DESC, token) AS INTEGER) AS rank, token, count FROM c QUALIFY rank <= 20
