"""Readers and writers: input tables, feeds, CSV files, stored tables and exports."""
