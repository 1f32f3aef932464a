"""Readers for landed tables, agent uploads, issue tracker responses and historical CSV files."""
