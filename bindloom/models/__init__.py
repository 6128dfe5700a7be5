"""Binding models and their training. Spark shards the examples; tasks do the linear algebra."""
