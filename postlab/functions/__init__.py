"""Column-level building blocks: tokens, seeded hashes and post times."""
