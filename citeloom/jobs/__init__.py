"""End-to-end batch jobs that read input files and write results."""
