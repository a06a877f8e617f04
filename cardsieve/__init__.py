"""A card-transaction warehouse with fraud detection, built on Spark DataFrames."""

__version__ = "0.1.0"
