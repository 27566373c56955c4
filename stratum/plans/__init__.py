"""The catalogue jobs: cleaning, rankings, reports, quality checks, pipeline stages."""
