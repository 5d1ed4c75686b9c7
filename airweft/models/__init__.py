"""Model training on Spark, and compact fitted models that are sent to executors for scoring."""
