"""Readers and writers: input tables, pair files, score files, stored tables and saved models."""
