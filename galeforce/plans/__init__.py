"""Composed jobs: silver and gold refreshes, full and incremental runs, audits."""
