"""lokerlens: job-market analytics on Spark.

Turns landed job-board fetches (HTML pages, sitemaps, API responses) and the
exported postings tables of three Indonesian boards into one cleaned postings
table, derives salary, education, experience, city and skill features from
Indonesian and English text, and produces skill-demand, salary and geography
reports. Every operator is a DataFrame -> DataFrame transformation.
"""

__version__ = "0.1.0"
