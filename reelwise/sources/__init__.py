"""Readers for the site's tables and files, and the versioned store that jobs publish to."""
