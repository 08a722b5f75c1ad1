"""Reusable DataFrame operators: lookups, ordered scans, first-row picks, merges, clusters."""
