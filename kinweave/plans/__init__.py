"""End-to-end batch jobs that read inputs, chain operators, write results and return run reports."""
