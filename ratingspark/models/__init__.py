"""Rating models: training, persistence, prediction and recommendation."""
