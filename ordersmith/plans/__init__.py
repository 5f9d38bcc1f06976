"""Table-level jobs: cleaners, checks, marts, reports, analytics and whole runs."""
