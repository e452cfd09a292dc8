"""Readers for raw tables and delivered extracts, and table sinks."""
