"""Health check audits, severity-based routing of findings, and Markdown reports."""
