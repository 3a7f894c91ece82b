"""Models trained on meter readings with Spark ML and Spark SQL."""
