"""reviewlens: app-store review analytics on Spark.

Collects landed review feeds, cleans them, scores sentiment, tags themes,
ranks keywords with TF-IDF, loads a small star schema idempotently and builds
report tables, all as DataFrame operators that scale with the data.
"""

__version__ = "0.1.0"
