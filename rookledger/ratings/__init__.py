"""Iterative rating algorithms whose interdependent results require multiple Spark passes."""
