"""Arrest feature table and decision-tree model."""
