"""DataFrame-to-DataFrame operators: ingest, cleaning, quality checks and analyses."""
