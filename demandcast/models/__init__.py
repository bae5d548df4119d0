"""Forecast model training, evaluation and explanation. Every fit is a distributed Spark job over the full panel."""
