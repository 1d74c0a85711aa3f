"""Batch jobs that process input directories into output directories or maintain stored tables."""
