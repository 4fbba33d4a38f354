"""Preparation of documents for language-model training: sharding, quality and
toxicity scoring, duplicate removal, mixing and packing, each as Spark jobs."""
