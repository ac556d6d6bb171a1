"""Ingestion of staged CSV lines into typed tables."""
