"""Jobs that modify a store. Each step is a single commit, so a failed job can safely be rerun."""
