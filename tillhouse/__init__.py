"""Daily retail ETL pipeline on Spark: bronze ingestion, silver cleaning, gold tables and reports."""

__version__ = "0.1.0"
