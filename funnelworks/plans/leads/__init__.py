"""Last-touch leads, spend and attributed enrollments per channel group."""
