"""Hotel review analytics on Apache Spark: ingestion, sentiment, photos and a dashboard mart."""

__version__ = "0.1.0"
