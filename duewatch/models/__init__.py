"""Late-delivery models on Spark ML: training, selection, persistence, validation and inference."""
