"""Batch jobs that keep the tables and views of a warehouse up to date."""
