"""Catalogue analytics: awards, ratings, box office, titles and people."""
