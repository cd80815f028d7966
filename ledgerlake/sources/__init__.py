"""Readers: the stacked raw filing tables, archives, staged files, exported documents and listing pages."""
