"""DataFrame-to-DataFrame operators: profiling, findings, checks, cleaning, reports."""
