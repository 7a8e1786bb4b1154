"""Data sources and storage: topics, tables, rule files and directories."""
