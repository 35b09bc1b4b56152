"""Operators for preparing training text: scans, filters, de-duplication and tokenization."""
