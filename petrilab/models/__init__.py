"""Model training, inference and evaluation on Spark."""
