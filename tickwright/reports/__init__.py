"""Build the context for per-ticker reports and render them as Markdown."""
