"""PySpark data pipelines for a game recommender.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles reads and writes, and ``plans`` and ``streaming`` compose them into jobs.
"""
