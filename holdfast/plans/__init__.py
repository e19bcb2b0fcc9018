"""Batch jobs that compose the operators, write their results to a workspace, and are safe to rerun."""
