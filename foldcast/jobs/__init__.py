"""Scheduled jobs. Each reads source tables, writes to a workspace and is safe to rerun."""
