"""The merge classifier: data splitting, training, evaluation, tuning, explainability and model tracking."""
