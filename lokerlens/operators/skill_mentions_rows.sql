-- Distinct lexicon skills of each cleaned posting.
SELECT DISTINCT source_platform, seq, experience_group, education_min, token AS skill,
  CASE WHEN list_contains(['excel', 'microsoft', 'office', 'word', 'powerpoint', 'python', 'java', 'php', 'javascript', 'react', 'sql', 'mysql', 'database', 'tableau', 'sap', 'erp', 'seo', 'sem', 'digital', 'accounting', 'finance', 'keuangan', 'teknik', 'komputer', 'software', 'ui', 'ux', 'design', 'desain', 'pemasaran', 'cloud', 'aws', 'azure', 'docker', 'git', 'linux', 'figma', 'photoshop', 'laravel', 'node.js', 'html', 'css', 'mongodb', 'kubernetes', 'c#', 'c++', 'sales', 'marketing'], token) THEN 'Hard Skill' ELSE 'Soft Skill' END AS skill_type
FROM token_rows WHERE list_contains(['excel', 'microsoft', 'office', 'word', 'powerpoint', 'python', 'java', 'php', 'javascript', 'react', 'sql', 'mysql', 'database', 'tableau', 'sap', 'erp', 'seo', 'sem', 'digital', 'accounting', 'finance', 'keuangan', 'teknik', 'komputer', 'software', 'ui', 'ux', 'design', 'desain', 'pemasaran', 'cloud', 'aws', 'azure', 'docker', 'git', 'linux', 'figma', 'photoshop', 'laravel', 'node.js', 'html', 'css', 'mongodb', 'kubernetes', 'c#', 'c++', 'sales', 'marketing', 'komunikasi', 'communication', 'tim', 'team', 'teamwork', 'kolaborasi', 'teliti', 'detail', 'jujur', 'disiplin', 'gigih', 'kreatif', 'creative', 'mandiri', 'independent', 'leadership', 'kepemimpinan', 'problem', 'solving', 'analitis', 'inggris', 'english', 'interpersonal', 'negotiation', 'negoisasi', 'presentasi', 'presentation', 'inovatif', 'innovative'], token)
