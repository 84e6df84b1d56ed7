"""DataFrame-to-DataFrame operators: corpus, features, models, metrics, tuning."""
