"""Structured Streaming jobs over the rating feed and the document crawl."""
