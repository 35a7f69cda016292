-- Salary midpoint per input row.
SELECT source_table, seq, salary_avg_numeric FROM derived_postings
