"""Select recipients and channels for overdue notices. Messages are only queued, never sent."""
