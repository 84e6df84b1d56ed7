"""Binary text-sentiment classification on Apache Spark.

The package assembles labelled corpora, cleans and tokenizes text, learns word
vectors, trains and tunes classifiers with Spark ML, scores line streams with
Structured Streaming and measures the results, all as DataFrame jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
