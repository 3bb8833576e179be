"""Business logic shared across jobs: derived columns, valid ranges, sales, high-water marks and order changes."""
