"""Player behaviour models, with training and inference on Spark."""
