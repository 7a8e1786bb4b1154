"""Reusable DataFrame transforms from which the jobs are composed."""
