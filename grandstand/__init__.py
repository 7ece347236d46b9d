"""Baseball crawl processing and fan engagement analytics on Apache Spark."""

__version__ = "0.1.0"
