"""Runnable jobs: read the store tables from a folder, run an operator, write its outputs."""
