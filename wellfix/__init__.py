"""Spark pipelines that reconcile oil and gas well locations across data vendors."""
