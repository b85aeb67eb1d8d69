"""The jobs as DataFrame plans: audit, quality checks, cleaning, models, reports, batch and incremental jobs."""
