"""Column-level helpers and seeded generators; they build expressions, never touch rows."""
