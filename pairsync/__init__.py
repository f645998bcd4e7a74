"""Validate, refresh and publish retailers' product matches with Apache Spark."""
