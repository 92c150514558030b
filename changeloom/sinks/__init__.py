"""Targets: keyed upsert tables, replaceable append folders, batched analytical writes."""
