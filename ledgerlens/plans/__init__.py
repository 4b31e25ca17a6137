"""Multi-step workflows that update a table store and are safe to rerun."""
