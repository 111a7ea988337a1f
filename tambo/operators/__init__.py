"""Operators that stay distributed at any size: dense numbering, tiles, trailing windows, lookups."""
