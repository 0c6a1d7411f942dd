"""Composed jobs: cleaning recipes, the license-owner merge, reports, publishing
and validation of the daily snapshot."""
