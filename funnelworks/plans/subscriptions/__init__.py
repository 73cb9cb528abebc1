"""Subscription enrollments, exits, retention and recurring revenue, derived from the billing plan history."""
