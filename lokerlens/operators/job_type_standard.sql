-- Standard job type labels per input row.
SELECT source_table, seq, job_type FROM derived_postings
