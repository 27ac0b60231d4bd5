"""Readers for vendor feeds, and storage for landing files and tables."""
