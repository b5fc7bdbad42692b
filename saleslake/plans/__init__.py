"""Composed jobs: landing, silver builds, gold tables, audits and the daily refresh."""
