"""End-to-end jobs that read delivered files or tables and write results to an output folder."""
