"""Models trained on order history: clusters, churn, late shipments, demand and recommendations."""
