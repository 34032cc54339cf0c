"""Whole jobs over the feed's tables: each takes a session and a base folder."""
