"""tunelens: Spark-native cleaning, profiling, classification and recommendation
for user-item listening logs and audio feature tables.

Layers, from the bottom up:

* ``tunelens.functions``  -- column expressions (fixed-width cuts, key hashes, gains).
* ``tunelens.sources``    -- typed readers and writers for the raw tables and text files.
* ``tunelens.operators``  -- DataFrame-in, DataFrame-out relational building blocks.
* ``tunelens.ml``         -- feature preparation, classifiers and the ALS recommender.
* ``tunelens.evaluation`` -- classification and ranking metrics over prediction tables.
* ``tunelens.plans``      -- the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``tunelens.streaming``  -- Structured Streaming versions of the cleaning and totals jobs.
"""

__version__ = "0.1.0"
