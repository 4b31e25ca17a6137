"""Readers and writers: CSV deliveries, the table store, CSV exports and databases."""
