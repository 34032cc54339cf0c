"""Readers and writers at the edges of every job."""
