"""Spark MLlib models for predicting game results and ratings."""
