"""Reusable column expressions: field splitting, bit arithmetic and digests."""
