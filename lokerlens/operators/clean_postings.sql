-- The cleaned table.
SELECT * FROM cleaned_postings
