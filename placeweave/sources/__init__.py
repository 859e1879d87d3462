"""Readers and writers for input tables, release folders, stored tables, CSV and relational databases."""
