"""Structured Streaming jobs over arriving workbook files."""
