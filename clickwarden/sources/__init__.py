"""Readers and writers: landed JSON-lines files, broker records, the score cache and the verdict store."""
