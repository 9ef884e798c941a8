"""Batch jobs for ETL and warehouse maintenance."""
