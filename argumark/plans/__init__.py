"""End-to-end batch jobs: each takes its inputs and an output directory, and returns its result."""
