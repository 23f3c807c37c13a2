"""Readers for landing tables, CSV export folders and questionnaire files."""
