"""Batch jobs that read tables, apply operators, and write to a store or report folder."""
