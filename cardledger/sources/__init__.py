"""Readers: the landed tables, raw CSV snapshots, curated text and archives."""
