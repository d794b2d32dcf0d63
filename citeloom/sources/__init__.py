"""Readers and writers for the tables, files and topics that the jobs exchange."""
