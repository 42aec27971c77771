"""Shelftrack: build a catalog, price history and reports from raw marketplace listing pages."""

__version__ = "0.1.0"
