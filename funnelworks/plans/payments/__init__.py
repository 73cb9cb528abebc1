"""Payment volume collected by organizations, by payment method."""
