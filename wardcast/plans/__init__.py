"""Batch jobs and reports for the hospital warehouse."""
