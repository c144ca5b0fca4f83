"""Operators for preparing training corpora: duplicates, mixing, scoring, scans, packing and search."""
