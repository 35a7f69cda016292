-- One row per cleaned posting and distinct lexicon skill.
SELECT * FROM skill_mentions_rows
