"""Column expressions shared by the jobs: JSON decoding, epoch handling, addresses, URLs and click ids."""
