"""Input table readers and storage for a workspace's tables, logs, snapshots and models."""
