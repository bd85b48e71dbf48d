"""Model features, preprocessing, learners, evaluation and forecasting."""
