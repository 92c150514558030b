"""Relational operators on changelogs: ordered scans, keyed reductions, joins."""
