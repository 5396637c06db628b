"""Spark-native retrieval and classification engine.

The package turns a category graph and fetched articles into a chunked,
embedded store, answers exact nearest-neighbour searches over it, builds
prompts from the retrieved context, labels generated answers and scores them.
Every step is a DataFrame transformation, so it runs unchanged from a laptop
to a large cluster.
"""

__version__ = "0.1.0"
