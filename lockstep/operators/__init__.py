"""DataFrame operators: diffs, syncs, DML, key checks, histories, clustering and sketches."""
