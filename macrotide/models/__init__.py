"""Statistical models. Spark runs the steps that scale with the data; NumPy the bounded-size ones."""
