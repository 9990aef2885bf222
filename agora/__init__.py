"""agora: batch and streaming analytics over question-and-answer forum data on Spark.

The forum has five state tables (users, questions, replies, question_follows,
question_likes) and six feed tables of raw writes.  Every operator is a function
from DataFrames to DataFrames; the jobs in :mod:`agora.plans` and
:mod:`agora.streaming` apply feeds to the state and publish new snapshots.
"""

__version__ = "0.1.0"
