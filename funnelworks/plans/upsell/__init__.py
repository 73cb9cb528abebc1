"""Add-on feature upsells, downsells and adoption, derived from each organization's plan history."""
