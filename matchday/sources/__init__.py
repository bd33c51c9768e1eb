"""Readers and writers: landed responses, topic logs and stored tables."""
