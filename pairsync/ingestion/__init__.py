"""Ingestion of model-suggested matches and the raw pricing feed."""
