"""Staging models, marts and job-market views, defined as functions of the source tables."""
