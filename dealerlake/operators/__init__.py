"""Column-level operators: latest row per key, dense ids, insensitive grouping, graph and gap logic."""
