"""forumpulse: stance analytics over forum comments on Apache Spark.

Comment text becomes clause-bounded n-grams, two logistic-regression heads
(positive, negative) score it, and reports give the share of flagged
comments per thread, day, state, score and community, in batch and as
streams. See ``forumpulse.plans.queries`` for the jobs.
"""
