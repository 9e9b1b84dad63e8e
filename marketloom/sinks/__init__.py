"""Output tables and JSON documents that the jobs publish."""
