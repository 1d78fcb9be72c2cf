"""General-purpose DataFrame operators used to build jobs. Independent of key management."""
