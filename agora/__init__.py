"""Forum analytics on Spark.

Every operator takes DataFrames of the forum tables (users, questions, replies,
question_follows, question_likes and their change batches) and returns a lazy
DataFrame that answers for the whole table in one Spark job.
"""

from agora.sources.forum import Forum, load_forum, read_changes

__all__ = ["Forum", "load_forum", "read_changes"]
