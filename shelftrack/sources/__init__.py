"""Readers and writers for input tables, stored tables, the warehouse and the BI database."""
