"""Structured Streaming jobs over the page-view log and GDocs revisions."""
