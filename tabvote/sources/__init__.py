"""Readers and writers: declared tables, CSV files, parameter files, submissions and incremental tables."""
