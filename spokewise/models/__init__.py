"""Models trained on historical readings.

The modules `forecast`, `stockout`, `usage` and `faults` each have `learn(readings, folder)`, which
trains and saves a model, and `apply(readings, folder)`, which runs the saved model on any readings.
"""
