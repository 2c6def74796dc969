"""seqyard: DataFrame jobs that prepare, check and deliver sequencing-run output.

File listings, project manifests, label exports, returned sample sheets, the
top-up pool and transfer logs are all tables here.  Every job is a lazy
DataFrame plan; Spark partitions, shuffles and optimizes the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
