"""Restartable batch jobs that run operators and persist their results in a workspace."""
