-- The four requirement flags per input row.
SELECT source_table, seq, req_sales, req_excel_office, req_komunikasi, req_english FROM derived_postings
