"""End-to-end jobs. Each takes its inputs and an output directory, and can rerun if interrupted."""
