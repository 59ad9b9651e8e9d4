"""Analytics for streams of wiki page-creation events, built on PySpark."""

__version__ = "0.1.0"
