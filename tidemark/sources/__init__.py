"""Scans: landed tables, header CSV files, ZIP archives of CSV files, JSON documents."""
