-- Seniority bucket per input row.
SELECT source_table, seq, experience_group FROM derived_postings
