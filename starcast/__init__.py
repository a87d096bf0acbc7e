"""Star-rating prediction, recommendation and business similarity on Spark DataFrames."""

__version__ = "0.1.0"
