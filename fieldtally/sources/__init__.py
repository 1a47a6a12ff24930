"""Readers for tables, folders of files, workbooks, archives and SQL databases."""
