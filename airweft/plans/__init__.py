"""End-to-end batch jobs that read input directories, run operators, and write and report results."""
