"""Batch jobs that write tables and files to a caller-specified directory."""
