"""Feature preparation, classifiers and the recommender, on Spark MLlib."""
