"""Declarative data quality: validate tables against rules, and infer rules from data."""
