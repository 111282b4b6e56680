"""Input readers and storage for tables and release files."""
