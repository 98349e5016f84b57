"""Readers for the landed tables and the ordered sources built on them."""
