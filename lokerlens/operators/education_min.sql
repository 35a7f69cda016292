-- Lowest accepted education per input row.
SELECT source_table, seq, education_min FROM derived_postings
