"""Where data comes from and goes to: ordered input reads, headed CSV, the versioned table store."""
