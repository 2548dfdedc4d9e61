"""Readers and writers: captures, CSV files, inventories and stored tables."""
