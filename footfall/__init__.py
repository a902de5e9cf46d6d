"""footfall: behavioural analytics on Spark.

Web access-log reports, subscriber dwell time from cell records, co-occurrence and
collaborative-filtering recommenders with offline evaluation, PageRank, sparse matrix
products, and corpus tokenising with naive Bayes classification.  Every operator is a
function from DataFrames to DataFrames built from Spark SQL expressions, so Catalyst
plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
