"""Table protection: column encryption, row filters, column masks and access policies."""
