"""Incremental loads that update stored tables batch by batch instead of rebuilding them."""
