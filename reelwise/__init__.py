"""Movie recommendations, title search and word frequencies as Spark jobs."""

__version__ = "0.1.0"
