"""Read input tables, and write tables and files to shared storage."""
