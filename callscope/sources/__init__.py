"""Readers and writers of stored tables and the landing area."""
