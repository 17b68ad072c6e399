"""Readers and writers: declared-schema table reads, delimited text round trips and the
shared work folder for written tables."""
