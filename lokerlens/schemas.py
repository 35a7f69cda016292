"""Declared schemas of the postings, landing and cleaned tables."""

from pyspark.sql import types as T

# The eleven exported posting fields, in export order.
POSTING_FIELDS = [
    "job_title", "company_name", "location", "job_type", "experience_level",
    "education_req", "salary_range", "job_requirements", "job_responsibilities",
    "posted_date", "source_platform",
]

# The three exported postings tables, in the order in which they are appended.
POSTINGS_TABLES = ["glints_postings", "linkedin_postings", "karir_postings"]

POSTINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in POSTING_FIELDS])

FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_on", T.DateType()),
])

DERIVED_FIELDS = [
    ("education_min", T.StringType()),
    ("salary_avg_numeric", T.DoubleType()),
    ("experience_group", T.StringType()),
    ("req_sales", T.IntegerType()),
    ("req_excel_office", T.IntegerType()),
    ("req_komunikasi", T.IntegerType()),
    ("req_english", T.IntegerType()),
]

CLEANED_SCHEMA = T.StructType(
    list(POSTINGS_SCHEMA.fields)
    + [T.StructField(n, t) for n, t in DERIVED_FIELDS])

CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]

# Columns of a posting produced by extraction: landing position plus the fields.
EXTRACTED_COLUMNS = ["fetch_seq", "position"] + POSTING_FIELDS
