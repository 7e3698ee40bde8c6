"""End-to-end jobs.  Each job function takes a SparkSession and the folder
holding the raw tables, runs the operators it needs, writes the tables the
job owns, and returns a DataFrame."""
