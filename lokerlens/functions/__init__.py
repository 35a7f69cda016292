"""Column-expression helpers for text, dates, labels, HTML and JSON."""
