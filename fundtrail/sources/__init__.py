"""Readers that parse files, captured pages, feeds and raw tables into rows of string cells."""
