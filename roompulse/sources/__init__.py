"""Readers for the crawl feed, the room documents and the archive tables."""
