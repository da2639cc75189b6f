"""Readers for the landing listing, the change notifications, the run history and real files."""
