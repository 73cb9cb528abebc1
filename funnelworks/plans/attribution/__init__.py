"""Multi-touch attribution: journeys, touch weights, funnel milestones and channel economics."""
