"""Readers for the raw tables and the cleaning steps every other job builds on."""
