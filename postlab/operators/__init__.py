"""DataFrame operators: cleaning, ordering and splitting, features, models and metrics."""
