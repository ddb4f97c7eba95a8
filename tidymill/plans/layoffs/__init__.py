"""Layoff announcements: staging, cleaning, searching and repairing company records."""
