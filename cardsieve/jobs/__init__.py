"""Batch jobs that update stored tables and models. Storage locations are always passed as arguments."""
