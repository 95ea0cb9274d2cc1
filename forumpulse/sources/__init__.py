"""Readers of the forum tables with column checks, and SQL over named views."""
