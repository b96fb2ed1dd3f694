"""Feature preparation, clustering and classification on Spark ML."""
