"""Tree-based close price models: features, training, scoring, persistence and experiments."""
