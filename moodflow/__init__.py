"""moodflow: tweet sentiment analytics on Spark.

Trains a multinomial Naive Bayes classifier on a labelled tweet corpus
(delimited text or XML), classifies a sharded stream of JSON envelopes and
reports ranked label counts over sliding time windows.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
