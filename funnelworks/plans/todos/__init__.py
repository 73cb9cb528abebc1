"""To-do lists rebuilt from their request log."""
