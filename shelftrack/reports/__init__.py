"""Reports on the catalog, the price history, search results and data quality."""
