"""Structured Streaming over the landing zone of property-record files."""
