"""Readers and writers: landed tables, the message log and the three zones."""
