"""Readers for table folders, drop folders, workbooks, CSV files and sites."""
