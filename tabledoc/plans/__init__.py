"""Schema migrations: compare databases, plan changes, check for data loss and apply the changes."""
