"""DataFrame-to-DataFrame operators; they never read or write storage."""
