"""DataFrame-to-DataFrame operators: ingest, rate rule, windows and scores, streak rule, windowed policy."""
