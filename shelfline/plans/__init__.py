"""Whole-table jobs that read, gate and write datasets in a fixed order."""
