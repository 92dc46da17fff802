"""Composed jobs: clean-up of span tables, tenant runs, file scoring, reports."""
