"""Ingestion of title dumps, crawled documents and rating updates."""
