"""End-to-end jobs: migrations that write the normalised tables, and reports run on them."""
