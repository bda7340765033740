"""Readers and writers: raw invoice lines, the daily panel, scored holdouts."""
