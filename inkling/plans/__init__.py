"""Whole jobs composed from the operators: the incremental word count and its replays."""
