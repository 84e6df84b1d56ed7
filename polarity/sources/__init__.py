"""Readers and writers for the raw sources and the files the jobs exchange."""
