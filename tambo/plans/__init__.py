"""Cleaning, validation, star building, analyses, dashboard views and warehouse publication."""
