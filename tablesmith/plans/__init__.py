"""End-to-end jobs (read, transform, write, log) and the ready-made queries."""
