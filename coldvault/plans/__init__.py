"""Multi-table runs: copy, move, resume and the cutoff purges."""
