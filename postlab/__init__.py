"""postlab: Spark-native text classification for short public posts.

The library ingests labelled posts, cleans and splits them reproducibly,
builds TF-IDF features, fits and evaluates logistic-regression models,
scores new posts in batch or as a stream, and publishes results as tables.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
