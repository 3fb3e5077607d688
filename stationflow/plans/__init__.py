"""End-to-end jobs that read a workspace's files and write its outputs. Each is safe to rerun after any interruption."""
