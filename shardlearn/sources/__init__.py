"""Readers for the training tables and the versioned model store."""
