"""Readers for stored tables and landing directories, always with an explicit schema."""
