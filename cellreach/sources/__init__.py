"""Readers for input tables and raw files, and the warehouse that stores results."""
