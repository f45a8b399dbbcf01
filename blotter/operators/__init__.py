"""Relational building blocks shared by the dataset plans."""
