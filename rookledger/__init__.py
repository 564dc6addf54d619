"""Ratings, tournaments and standings for a chess federation, built on Apache Spark."""

__version__ = "0.1.0"
