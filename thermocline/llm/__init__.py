"""Preparation of training text: scoring, deduplication, scans, extraction,
formatting, search and packing over whole corpora."""
