"""Data sources and sinks: file formats, versioned datasets, the workspace and its Parquet snapshots."""
