"""Analytical queries over the data lake layers: searches, reports, trends and audits."""
