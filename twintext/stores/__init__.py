"""Stored tables that are kept up to date by idempotent merges."""
