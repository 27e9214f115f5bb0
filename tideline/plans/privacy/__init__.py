"""User-level jobs: erasure, sampling and account linking."""
