"""Structured Streaming jobs for the crawl feed, with support for replaying archived data."""
