"""DataFrame-to-DataFrame steps of the pipeline and of the dashboard."""
